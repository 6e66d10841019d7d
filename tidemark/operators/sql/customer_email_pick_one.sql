SELECT customer_id, email, email_key, country, created_at
FROM staged_customers WHERE customer_id = canonical_customer_id
