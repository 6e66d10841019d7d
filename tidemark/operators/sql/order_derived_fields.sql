SELECT order_id, order_date, status, total_amount, year_month, is_valid FROM enriched
