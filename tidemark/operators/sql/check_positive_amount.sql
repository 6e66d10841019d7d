SELECT total_amount FROM staged WHERE total_amount <= 0 OR total_amount IS NULL
