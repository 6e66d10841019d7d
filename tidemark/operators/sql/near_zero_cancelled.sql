SELECT order_id, status, total_amount, is_near_zero_cancelled FROM staged
