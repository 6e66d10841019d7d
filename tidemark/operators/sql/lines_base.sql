, lines AS (
  SELECT DISTINCT l.*, CASE WHEN regexp_full_match(quantity, '[0-9]{1,9}') THEN CAST(quantity AS BIGINT) END AS q,
    CASE WHEN regexp_full_match(unit_price, '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(unit_price AS DECIMAL(18,2)) END AS p
  FROM raw_order_lines l
), staged_lines AS (
  SELECT order_id, line_number, l.product_id,
    coalesce(nullif(trim(c.category, E' \t\n\r\f\v'), ''), 'UNKNOWN') AS category,
    q AS quantity, p AS unit_price, CAST(q * p AS DECIMAL(28,2)) AS line_amount
  FROM lines l LEFT JOIN raw_products c ON c.product_id = l.product_id
  WHERE q > 0 AND p > 0
)
