SELECT year_month, CAST(count(*) FILTER (WHERE NOT has_customer) AS BIGINT) AS orphan_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE NOT has_customer), 0) AS DOUBLE) AS orphan_revenue,
       CAST(sum(total_amount) AS DOUBLE) AS total_revenue,
       CAST(coalesce(sum(total_amount) FILTER (WHERE NOT has_customer), 0) AS DOUBLE) / CAST(sum(total_amount) AS DOUBLE) AS orphan_share
FROM valid GROUP BY year_month
