SELECT country, year_month,
       CAST(coalesce(sum(revenue) FILTER (WHERE months_since = 0), 0) AS DOUBLE) AS new_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE months_since > 0), 0) AS DOUBLE) AS returning_revenue,
       CAST(count(*) FILTER (WHERE months_since = 0) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE months_since > 0) AS BIGINT) AS returning_customers
FROM cohorts GROUP BY country, year_month
