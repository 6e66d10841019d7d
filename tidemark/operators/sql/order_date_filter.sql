SELECT order_id, customer_id, d AS order_date, status, amt AS total_amount, currency, u AS updated_at
FROM typed WHERE d BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
