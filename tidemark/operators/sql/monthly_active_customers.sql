SELECT country, year_month, CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM valid GROUP BY country, year_month
