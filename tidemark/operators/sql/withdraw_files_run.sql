, faulty AS (
  SELECT DISTINCT source_file FROM typed WHERE load_day BETWEEN DATE '2024-02-12' AND DATE '2024-02-18' AND source_file IS NOT NULL
), remaining AS (
  SELECT * FROM typed WHERE source_file IS NULL OR source_file NOT IN (SELECT source_file FROM faulty)
), newest AS (
  SELECT * FROM remaining QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY
    u DESC NULLS LAST, amt DESC NULLS LAST, loaded_at DESC NULLS LAST, order_date DESC NULLS LAST, status DESC NULLS LAST,
    total_amount DESC NULLS LAST, customer_id DESC NULLS LAST, source_file DESC NULLS LAST) = 1
), after_withdrawal AS (
  SELECT coalesce(c.country, 'UNKNOWN') AS country, strftime(d, '%Y-%m') AS year_month, CAST(sum(amt) AS DOUBLE) AS revenue, count(*) AS orders
  FROM newest n LEFT JOIN customers c ON n.customer_id = c.customer_id
  WHERE d BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' AND status IN ('completed', 'shipped') AND amt > 0
  GROUP BY ALL
)
SELECT country, year_month, coalesce(m.total_revenue, 0) AS revenue_before, coalesce(a.revenue, 0) AS revenue_after,
       coalesce(m.order_count, 0) AS orders_before, coalesce(a.orders, 0) AS orders_after
FROM monthly m FULL JOIN after_withdrawal a USING (country, year_month)
