SELECT customer_id, email, email_key, country, created_at, is_duplicate_email, canonical_customer_id
FROM staged_customers
