SELECT country, year_month, CAST(count(*) AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE status = 'refunded') AS BIGINT) AS refunded_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'refunded'), 0) AS DOUBLE) AS refunded_amount,
       count(*) FILTER (WHERE status = 'refunded') / count(*) AS refund_rate
FROM enriched GROUP BY country, year_month
