SELECT customer_id, strftime(min(order_date), '%Y-%m') AS cohort_month, min(order_date) AS first_order_date
FROM valid GROUP BY customer_id
