SELECT c.cohort_month, c.months_since, CAST(count(*) AS BIGINT) AS active_customers,
       CAST(s.size AS BIGINT) AS cohort_size, count(*) / s.size AS retention_rate,
       CAST(sum(c.orders) AS BIGINT) AS order_count, CAST(sum(c.revenue) AS DOUBLE) AS total_revenue
FROM cohorts c
JOIN (SELECT cohort_month, count(*) AS size FROM cohorts WHERE months_since = 0 GROUP BY cohort_month) s
  ON c.cohort_month = s.cohort_month
GROUP BY c.cohort_month, c.months_since, s.size
