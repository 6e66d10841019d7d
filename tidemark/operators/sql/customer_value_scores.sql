, bought AS (
  SELECT customer_id, CAST(DATE '2024-03-31' - max(order_date) AS INTEGER) AS recency_days, count(*) AS order_count,
         CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue
  FROM valid GROUP BY customer_id
)
SELECT *,
       CAST(1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY order_count) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY total_revenue) - 1)) // count(*) OVER () AS INTEGER) AS revenue_score
FROM bought
