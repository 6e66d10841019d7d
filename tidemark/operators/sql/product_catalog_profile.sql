SELECT category, CAST(count(*) AS BIGINT) AS product_count,
       CAST(count(*) FILTER (WHERE price > 0) AS BIGINT) AS priced_count,
       CAST(count(*) FILTER (WHERE price IS NULL OR price <= 0) AS BIGINT) AS bad_price_count,
       CAST(min(price) FILTER (WHERE price > 0) AS DOUBLE) AS min_price,
       CAST(max(price) FILTER (WHERE price > 0) AS DOUBLE) AS max_price,
       CAST(sum(price) FILTER (WHERE price > 0) AS DOUBLE) / count(*) FILTER (WHERE price > 0) AS avg_price
FROM (SELECT coalesce(nullif(regexp_replace(category, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ''), 'UNKNOWN') AS category,
             CASE WHEN regexp_full_match(unit_price, '-?[0-9]+([.][0-9]{1,2})?')
                  THEN TRY_CAST(unit_price AS DECIMAL(18,2)) END AS price
      FROM raw_products)
GROUP BY category
