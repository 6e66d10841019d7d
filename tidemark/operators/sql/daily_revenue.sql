SELECT country, order_date, CAST(sum(total_amount) AS DOUBLE) AS revenue, CAST(count(*) AS BIGINT) AS order_count
FROM valid GROUP BY country, order_date
