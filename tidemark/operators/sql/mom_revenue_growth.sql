SELECT cur.country, cur.year_month, CAST(cur.rev AS DOUBLE) AS total_revenue,
       CAST(prev.rev AS DOUBLE) AS prev_revenue,
       CASE WHEN prev.rev <> 0 THEN (CAST(cur.rev AS DOUBLE) - CAST(prev.rev AS DOUBLE)) * 100 / CAST(prev.rev AS DOUBLE) END AS growth_pct
FROM (SELECT country, year_month, min(year(order_date) * 12 + month(order_date)) AS m, sum(total_amount) AS rev
      FROM valid GROUP BY country, year_month) cur
LEFT JOIN (SELECT country, min(year(order_date) * 12 + month(order_date)) AS m, sum(total_amount) AS rev
           FROM valid GROUP BY country, year_month) prev
  ON cur.country = prev.country AND prev.m = cur.m - 1
