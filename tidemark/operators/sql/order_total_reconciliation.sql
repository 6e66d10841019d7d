SELECT order_id, order_date, total_amount, lines_amount, total_amount - lines_amount AS difference,
  CASE WHEN lines_amount IS NULL THEN 'no_lines' ELSE 'amount_differs' END AS issue
FROM valid LEFT JOIN (SELECT order_id, sum(line_amount) AS lines_amount FROM staged_lines GROUP BY order_id) USING (order_id)
WHERE lines_amount IS NULL OR lines_amount <> total_amount
