SELECT country, order_date, CAST(daily AS DOUBLE) AS daily_revenue,
       CAST(sum(daily) OVER (PARTITION BY country ORDER BY order_date
            RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling_revenue
FROM (SELECT country, order_date, sum(total_amount) AS daily FROM valid GROUP BY country, order_date)
