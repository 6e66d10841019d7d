, instants AS (
  SELECT DISTINCT order_id, loaded_at, min(rn) OVER (PARTITION BY order_id ORDER BY loaded_at) AS rn
  FROM ranked
), known AS (
  SELECT i.order_id, i.loaded_at, r.customer_id, r.status IS NOT DISTINCT FROM 'pending' AS pending
  FROM instants i JOIN ranked r ON i.order_id = r.order_id AND i.rn = r.rn
), became AS (
  SELECT *, lag(pending, 1, false) OVER (PARTITION BY order_id ORDER BY loaded_at) AS was_pending FROM known
), starts AS (
  SELECT order_id, loaded_at AS pending_since, loaded_at + INTERVAL 336 HOURS AS alert_at FROM became WHERE pending AND NOT was_pending
)
SELECT s.order_id, arg_max(k.customer_id, k.loaded_at) AS customer_id, pending_since, alert_at
FROM starts s JOIN known k ON k.order_id = s.order_id AND k.loaded_at BETWEEN pending_since AND alert_at
WHERE alert_at < (SELECT max(loaded_at) FROM raw_orders)
GROUP BY s.order_id, pending_since, alert_at
HAVING bool_and(k.pending)
