SELECT k.customer_id, k.email, k.country, k.created AS created_at
FROM customer_keys k WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.customer_id = k.customer_id)
