SELECT s.order_id, s.customer_id FROM staged s
WHERE s.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = s.customer_id)
