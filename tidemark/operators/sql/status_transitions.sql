SELECT prev AS from_status, status AS to_status, CAST(count(*) AS BIGINT) AS transitions
FROM (SELECT status, lag(status) OVER (PARTITION BY order_id ORDER BY
        u ASC NULLS FIRST, amt ASC NULLS FIRST, loaded_at ASC NULLS FIRST, order_date ASC NULLS FIRST,
        status ASC NULLS FIRST, total_amount ASC NULLS FIRST, customer_id ASC NULLS FIRST, source_file ASC NULLS FIRST) AS prev
      FROM typed)
WHERE prev IS NOT NULL AND prev <> status GROUP BY prev, status
