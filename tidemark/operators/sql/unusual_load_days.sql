, counted AS (
  SELECT load_day, count(*) AS n, count(*) FILTER (WHERE d IS NULL OR d NOT BETWEEN DATE '2024-01-01' AND DATE '2024-03-31') AS bad_date,
    count(*) FILTER (WHERE amt IS NULL) AS missing_amount,
    count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM raw_customers)) AS orphan
  FROM typed GROUP BY load_day
), calendar AS (
  SELECT CAST(unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY)) AS DATE) AS load_day FROM counted
), measured AS (
  SELECT load_day, unnest(['rows_loaded', 'bad_date', 'missing_amount', 'orphan']) AS measure,
    unnest([CAST(coalesce(n, 0) AS DOUBLE), bad_date / n, missing_amount / n, orphan / n]) AS value
  FROM calendar LEFT JOIN counted USING (load_day)
), middle AS (
  SELECT m.load_day, m.measure, m.value, CASE WHEN count(p.value) >= 14 THEN median(p.value) END AS usual
  FROM measured m LEFT JOIN measured p ON p.measure = m.measure AND p.load_day BETWEEN m.load_day - 28 AND m.load_day - 1
  GROUP BY ALL
), distances AS (
  SELECT m.load_day, m.measure, m.value, m.usual, median(abs(p.value - m.usual)) AS spread
  FROM middle m LEFT JOIN measured p ON p.measure = m.measure AND p.load_day BETWEEN m.load_day - 28 AND m.load_day - 1
  GROUP BY ALL
)
SELECT *, coalesce(abs(value - usual) > 5 * greatest(spread, CASE measure WHEN 'rows_loaded' THEN 1 ELSE 0.01 END), false) AS is_unusual
FROM distances
