WITH buyers AS (
    SELECT customer_key,
           max(date) FILTER (quantity > 0) AS last_purchase,
           count(DISTINCT invoice_id) FILTER (quantity > 0) AS invoices,
           coalesce(sum(line_total), 0)::DECIMAL(28, 4) AS amount
    FROM fact_sales JOIN dim_date USING (date_key)
    WHERE customer_key IS NOT NULL
    GROUP BY ALL
    HAVING last_purchase IS NOT NULL
)
SELECT customer_key, (max(last_purchase) OVER () - last_purchase)::INT AS recency_days,
       invoices, amount,
       (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS monetary_score
FROM buyers
