SELECT country, year_month, status, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(total_amount) AS DOUBLE) AS amount_sum,
       CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS missing_amount_count
FROM enriched GROUP BY country, year_month, status
