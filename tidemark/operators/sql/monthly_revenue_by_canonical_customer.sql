SELECT country, year_month, CAST(sum(total_amount) AS DOUBLE) AS total_revenue,
       CAST(count(*) AS BIGINT) AS order_count, CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value
FROM (
  SELECT v.year_month, v.total_amount,
         CASE WHEN sc.customer_id IS NULL THEN 'UNKNOWN'
              WHEN regexp_replace(coalesce(canon.country, ''), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') = '' THEN 'UNKNOWN'
              ELSE canon.country END AS country
  FROM valid v
  LEFT JOIN staged_customers sc ON v.customer_id = sc.customer_id
  LEFT JOIN raw_customers canon ON sc.canonical_customer_id = canon.customer_id
) GROUP BY country, year_month
