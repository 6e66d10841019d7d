SELECT CAST(row_number() OVER (ORDER BY rev DESC, customer_id ASC) AS INTEGER) AS rank,
       customer_id, country, CAST(rev AS DOUBLE) AS total_revenue, CAST(n AS BIGINT) AS order_count
FROM (SELECT customer_id, min(country) AS country, sum(total_amount) AS rev, count(*) AS n
      FROM valid GROUP BY customer_id)
ORDER BY rev DESC, customer_id ASC LIMIT 100
