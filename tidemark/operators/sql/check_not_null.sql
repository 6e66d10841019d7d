SELECT order_id, status, total_amount FROM staged WHERE total_amount IS NULL
