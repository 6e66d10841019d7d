SELECT email_key, CAST(customer_count AS BIGINT) AS customer_count,
       CAST(country_count AS BIGINT) AS country_count, canonical_customer_id, customer_ids
FROM email_groups WHERE customer_count > 1
