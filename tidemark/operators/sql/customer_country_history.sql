SELECT coalesce(h.label, 'UNKNOWN') AS country, year_month, CAST(sum(total_amount) AS DOUBLE) AS total_revenue,
  count(*) AS order_count, CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value
FROM valid v LEFT JOIN labelled h ON v.customer_id = h.customer_id AND (h.valid_from IS NULL OR h.valid_from <= v.order_date)
  AND (h.valid_to IS NULL OR h.valid_to > v.order_date)
GROUP BY 1, 2
