SELECT r.order_id, CAST(g.row_count AS BIGINT) AS row_count, CAST(g.distinct_updates AS BIGINT) AS distinct_updates,
       o.status AS oldest_status, r.status AS newest_status, o.status <> r.status AS status_changed,
       strftime(o.d, '%Y-%m') <> strftime(r.d, '%Y-%m') AS month_changed,
       CAST(r.amt - o.amt AS DECIMAL(18,2)) AS amount_change
FROM ranked r
JOIN (SELECT order_id, count(*) AS row_count, count(DISTINCT u) AS distinct_updates FROM typed GROUP BY order_id HAVING count(*) > 1) g
  ON r.order_id = g.order_id AND r.rn = 1
JOIN (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
        u ASC NULLS FIRST, amt ASC NULLS FIRST, loaded_at ASC NULLS FIRST, order_date ASC NULLS FIRST,
        status ASC NULLS FIRST, total_amount ASC NULLS FIRST, customer_id ASC NULLS FIRST, source_file ASC NULLS FIRST) AS orn
      FROM typed) o
  ON o.order_id = r.order_id AND o.orn = 1
