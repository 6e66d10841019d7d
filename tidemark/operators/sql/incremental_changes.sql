, first_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
           u DESC NULLS LAST, amt DESC NULLS LAST, loaded_at DESC NULLS LAST,
           order_date DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST,
           customer_id DESC NULLS LAST, source_file DESC NULLS LAST) AS frn
  FROM typed WHERE loaded_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'
), mark AS (
  SELECT max(u) AS m FROM first_ranked
  WHERE frn = 1 AND d BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
)
SELECT order_id, customer_id, order_date, status, total_amount, currency, updated_at, source_file, loaded_at
FROM typed, mark
WHERE loaded_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
  AND (mark.m IS NULL OR u IS NULL OR u >= mark.m - INTERVAL 30 DAYS)
