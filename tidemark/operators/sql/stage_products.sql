SELECT product_id,
       nullif(regexp_replace(name, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') AS name,
       nullif(regexp_replace(category, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') AS category,
       CASE WHEN regexp_full_match(unit_price, '-?[0-9]+([.][0-9]{1,2})?')
            THEN TRY_CAST(unit_price AS DECIMAL(18,2)) END AS unit_price
FROM raw_products
