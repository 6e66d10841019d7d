SELECT check_name, severity, failures, failures = 0 AS passed FROM (
SELECT 'mart_key_unique' AS check_name, 'error' AS severity,
       CAST((SELECT count(*) FROM (SELECT 1 FROM monthly GROUP BY country, year_month HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'mart_key_not_null', 'error', CAST((SELECT count(*) FROM monthly WHERE country IS NULL OR year_month IS NULL) AS BIGINT)
UNION ALL
SELECT 'orders_have_customer', 'error',
       CAST((SELECT count(*) FROM staged s WHERE s.customer_id IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = s.customer_id)) AS BIGINT)
UNION ALL
SELECT 'completed_amount_positive', 'error',
       CAST((SELECT count(*) FROM staged WHERE status = 'completed' AND (total_amount <= 0 OR total_amount IS NULL)) AS BIGINT)
UNION ALL
SELECT 'no_duplicate_orders', 'error',
       CAST((SELECT count(*) FROM (SELECT 1 FROM staged GROUP BY order_id HAVING count(*) > 1)) AS BIGINT)
)
