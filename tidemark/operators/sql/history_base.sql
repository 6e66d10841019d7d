, dated_changes AS (
  SELECT customer_id, CAST(NULL AS DATE) AS day, max(country) AS country FROM raw_customers GROUP BY customer_id
  UNION ALL
  SELECT customer_id, day, country FROM (
    SELECT customer_id, country, TRY_CAST(updated_at AS DATE) AS day,
      row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY loaded_at DESC NULLS LAST, country DESC NULLS LAST) AS place
    FROM raw_customer_changes
    WHERE regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(updated_at AS DATE) IS NOT NULL
  ) WHERE place = 1
), versions_only AS (
  SELECT customer_id, day, country FROM (
    SELECT *, lag(country) OVER w IS NOT DISTINCT FROM country AND row_number() OVER w > 1 AS same
    FROM dated_changes WINDOW w AS (PARTITION BY customer_id ORDER BY day NULLS FIRST)
  ) WHERE NOT same
), history AS (
  SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, country, day AS valid_from,
    lead(day) OVER w AS valid_to, lead(day) OVER w IS NULL AS is_current
  FROM versions_only WINDOW w AS (PARTITION BY customer_id ORDER BY day NULLS FIRST)
), labelled AS (
  SELECT *, CASE WHEN trim(coalesce(country, ''), E' \t\n\r\f\v') = '' THEN 'UNKNOWN' ELSE country END AS label FROM history
)
