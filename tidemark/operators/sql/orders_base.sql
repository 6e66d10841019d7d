WITH typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(order_date AS DATE) END AS d,
         CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(updated_at AS DATE) END AS u,
         CASE WHEN regexp_full_match(total_amount, '-?[0-9]+([.][0-9]{1,2})?')
              THEN TRY_CAST(total_amount AS DECIMAL(18,2)) END AS amt,
         CAST(timezone('UTC', loaded_at) AS DATE) AS load_day
  FROM raw_orders
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY order_id ORDER BY
           u DESC NULLS LAST, amt DESC NULLS LAST, loaded_at DESC NULLS LAST,
           order_date DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST,
           customer_id DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM typed
), staged AS (
  SELECT order_id, customer_id, d AS order_date, status, amt AS total_amount, currency,
         u AS updated_at, amt IS NULL AS is_amount_missing,
         coalesce(status = 'cancelled' AND amt BETWEEN 0 AND 0.01, false) AS is_near_zero_cancelled,
         load_day
  FROM ranked
  WHERE rn = 1 AND d BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
), quarantine AS (
  SELECT order_id, customer_id, order_date, status, total_amount, currency, updated_at,
         source_file, loaded_at, load_day,
         CASE WHEN rn > 1 THEN 'superseded'
              WHEN d IS NULL THEN 'invalid_date'
              WHEN d > DATE '2024-03-31' THEN 'future_date'
              ELSE 'old_date' END AS reason
  FROM ranked
  WHERE rn > 1 OR d IS NULL OR d NOT BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
), customers AS (
  SELECT customer_id,
         CASE WHEN regexp_replace(coalesce(country, ''), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') = ''
              THEN 'UNKNOWN' ELSE country END AS country
  FROM raw_customers
), enriched AS (
  SELECT s.order_id, s.customer_id, s.order_date, s.status, s.total_amount,
         strftime(s.order_date, '%Y-%m') AS year_month,
         coalesce(c.country, 'UNKNOWN') AS country,
         coalesce(s.status IN ('completed', 'shipped') AND s.total_amount > 0, false) AS is_valid,
         c.customer_id IS NOT NULL AS has_customer
  FROM staged s LEFT JOIN customers c ON s.customer_id = c.customer_id
), valid AS (
  SELECT * FROM enriched WHERE is_valid
), customer_keys AS (
  SELECT customer_id, email, country,
         CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(created_at AS DATE) END AS created,
         nullif(lower(regexp_replace(email, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')), '') AS email_key
  FROM raw_customers
), email_groups AS (
  SELECT email_key, count(*) AS customer_count, count(DISTINCT country) AS country_count,
         arg_min(customer_id, (created IS NULL, created, customer_id)) AS canonical_customer_id,
         list(customer_id ORDER BY customer_id) AS customer_ids
  FROM customer_keys WHERE email_key IS NOT NULL GROUP BY email_key
), staged_customers AS (
  SELECT k.customer_id, k.email, k.email_key, k.country, k.created AS created_at,
         coalesce(g.customer_count > 1, false) AS is_duplicate_email,
         coalesce(g.canonical_customer_id, k.customer_id) AS canonical_customer_id
  FROM customer_keys k LEFT JOIN email_groups g ON k.email_key = g.email_key
), monthly AS (
  SELECT country, year_month, CAST(sum(total_amount) AS DOUBLE) AS total_revenue,
         CAST(count(*) AS BIGINT) AS order_count,
         CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value
  FROM valid GROUP BY country, year_month
), customer_month AS (
  SELECT customer_id, min(country) AS country, year_month,
         min(year(order_date) * 12 + month(order_date)) AS m,
         count(*) AS orders, sum(total_amount) AS revenue
  FROM valid GROUP BY customer_id, year_month
), cohorts AS (
  SELECT *, min(m) OVER (PARTITION BY customer_id) AS cohort_m,
         min(year_month) OVER (PARTITION BY customer_id) AS cohort_month,
         CAST(m - min(m) OVER (PARTITION BY customer_id) AS INTEGER) AS months_since
  FROM customer_month
)
