SELECT order_id, customer_id, order_date, status, total_amount, currency, updated_at,
       is_amount_missing, is_near_zero_cancelled
FROM staged
