SELECT 'drop' AS policy, order_id, total_amount, is_amount_missing FROM staged WHERE total_amount IS NOT NULL
UNION ALL
SELECT 'default', order_id, coalesce(total_amount, CAST(0 AS DECIMAL(18,2))), is_amount_missing FROM staged
UNION ALL
SELECT 'flag', order_id, total_amount, is_amount_missing FROM staged
