SELECT load_day, CAST(count(*) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE d IS NULL OR d NOT BETWEEN DATE '2024-01-01' AND DATE '2024-03-31') AS BIGINT) AS bad_date_rows,
       CAST(count(*) FILTER (WHERE amt IS NULL) AS BIGINT) AS missing_amount_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = t.customer_id)) AS BIGINT) AS orphan_rows
FROM typed t GROUP BY load_day
