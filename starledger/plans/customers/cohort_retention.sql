WITH purchases AS (
    SELECT customer_key, date, line_total,
           date_trunc('month', min(date) OVER (PARTITION BY customer_key))::DATE AS cohort_month
    FROM fact_sales JOIN dim_date USING (date_key)
    WHERE customer_key IS NOT NULL AND quantity > 0
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_key) AS active_customers,
       active_customers / cohort_size AS retention,
       sum(line_total)::DECIMAL(28, 4) AS amount
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
