, closes AS (
  SELECT last_day(CAST(m AS DATE)) AS close_date
  FROM (SELECT unnest(generate_series(date_trunc('month', min(load_day)), date_trunc('month', max(load_day)), INTERVAL 1 MONTH)) AS m FROM typed)
), known AS (
  SELECT close_date, order_id, d, status, amt, row_number() OVER (PARTITION BY close_date, order_id ORDER BY
    u DESC NULLS LAST, amt DESC NULLS LAST, loaded_at DESC NULLS LAST, order_date DESC NULLS LAST, status DESC NULLS LAST) AS place
  FROM closes JOIN typed ON load_day <= close_date
), closed AS (
  SELECT close_date, strftime(d, '%Y-%m') AS year_month, sum(amt) AS revenue, count(*) AS orders
  FROM known WHERE place = 1 AND d BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' AND status IN ('completed', 'shipped') AND amt > 0
  GROUP BY ALL
), totals AS (
  SELECT close_date, year_month, CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS total_revenue, coalesce(orders, 0) AS order_count
  FROM closes CROSS JOIN (SELECT unnest(['2024-01', '2024-02', '2024-03']) AS year_month) LEFT JOIN closed USING (close_date, year_month)
)
SELECT *, CAST(total_revenue - lag(total_revenue, 1, 0) OVER (PARTITION BY year_month ORDER BY close_date) AS DECIMAL(28,2)) AS revenue_change
FROM totals
