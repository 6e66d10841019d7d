SELECT order_id, order_date, d AS order_day,
       CASE WHEN d IS NULL THEN 'invalid_date' WHEN d > DATE '2024-03-31' THEN 'future_date'
            WHEN d < DATE '2024-01-01' THEN 'old_date' END AS date_issue
FROM typed
