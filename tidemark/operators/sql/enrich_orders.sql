SELECT order_id, customer_id, order_date, status, total_amount, year_month, country, is_valid
FROM enriched
