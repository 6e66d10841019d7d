SELECT order_id, line_number, product_id, category, quantity, unit_price, line_amount FROM staged_lines
