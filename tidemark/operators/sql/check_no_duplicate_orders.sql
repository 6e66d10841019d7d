SELECT order_id, CAST(count(*) AS BIGINT) AS duplicate_count FROM raw_orders GROUP BY order_id HAVING count(*) > 1
