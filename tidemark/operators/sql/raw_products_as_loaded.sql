SELECT product_id, name, category, unit_price FROM raw_products
