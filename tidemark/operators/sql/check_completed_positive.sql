SELECT order_id, total_amount, status FROM staged
WHERE status = 'completed' AND (total_amount <= 0 OR total_amount IS NULL)
