SELECT country, year_month, total_revenue, order_count, avg_order_value FROM monthly
