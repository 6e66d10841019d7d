SELECT nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id,
       strftime(order_date, '%Y-%m-%d') AS order_date, nullif(status, '') AS status,
       CAST(total_amount AS VARCHAR) AS total_amount, nullif(currency, '') AS currency,
       strftime(updated_at, '%Y-%m-%d') AS updated_at
FROM staged
