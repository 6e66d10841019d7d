SELECT DISTINCT order_id, customer_id, order_date, status, total_amount, currency, updated_at, source_file, loaded_at
FROM raw_orders
