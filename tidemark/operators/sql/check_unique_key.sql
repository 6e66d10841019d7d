SELECT email, CAST(count(*) AS BIGINT) AS duplicate_count FROM raw_customers GROUP BY email HAVING count(*) > 1
