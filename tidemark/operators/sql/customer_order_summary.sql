SELECT customer_id, min(country) AS country, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(total_amount) AS DOUBLE) AS total_revenue, strftime(min(order_date), '%Y-%m') AS cohort_month
FROM valid GROUP BY customer_id
