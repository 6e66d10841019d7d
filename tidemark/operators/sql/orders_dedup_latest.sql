SELECT order_id, customer_id, d AS order_date, status, amt AS total_amount, currency, u AS updated_at
FROM ranked WHERE rn = 1
