SELECT category, year_month, CAST(sum(line_amount) AS DOUBLE) AS total_revenue,
  CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS order_count
FROM staged_lines JOIN valid USING (order_id) GROUP BY category, year_month
