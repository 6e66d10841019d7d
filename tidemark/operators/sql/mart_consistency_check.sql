SELECT (SELECT sum(total_revenue) FROM monthly) AS mart_revenue,
       CAST((SELECT sum(order_count) FROM monthly) AS BIGINT) AS mart_orders,
       CAST(sum(total_amount) AS DOUBLE) AS valid_revenue, CAST(count(*) AS BIGINT) AS valid_orders,
       CAST((SELECT sum(order_count) FROM monthly) AS BIGINT) = count(*)
         AND abs((SELECT sum(total_revenue) FROM monthly) - CAST(sum(total_amount) AS DOUBLE))
             <= 1e-9 * greatest(abs(CAST(sum(total_amount) AS DOUBLE)), 1.0) AS matches
FROM valid
