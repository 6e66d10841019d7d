SELECT c.country, c.cohort_month, c.months_since, CAST(count(*) AS BIGINT) AS active_customers,
       CAST(s.size AS BIGINT) AS cohort_size, count(*) / s.size AS retention_rate
FROM cohorts c
JOIN (SELECT country, cohort_month, count(*) AS size FROM cohorts WHERE months_since = 0 GROUP BY country, cohort_month) s
  ON c.cohort_month = s.cohort_month AND c.country = s.country
GROUP BY c.country, c.cohort_month, c.months_since, s.size
