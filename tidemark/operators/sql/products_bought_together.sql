, basket AS (
  SELECT DISTINCT order_id, product_id FROM staged_lines JOIN valid USING (order_id)
), held AS (
  SELECT product_id, count(*) AS n FROM basket GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
  CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM basket) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b
