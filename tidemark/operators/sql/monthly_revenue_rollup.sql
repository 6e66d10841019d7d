SELECT coalesce(country, 'ALL') AS country, coalesce(year_month, 'ALL') AS year_month,
       CAST(sum(total_amount) AS DOUBLE) AS total_revenue, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value
FROM valid GROUP BY GROUPING SETS ((country, year_month), (country), (year_month), ())
