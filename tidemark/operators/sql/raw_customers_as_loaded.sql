SELECT customer_id, email, country, created_at FROM raw_customers
