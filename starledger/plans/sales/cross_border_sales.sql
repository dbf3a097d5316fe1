WITH pairs AS (
    SELECT c.country AS customer_country, b.country AS billing_country,
           c.country <> b.country AS abroad, count(DISTINCT invoice_id) AS invoices,
           sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(28, 4) AS amount
    FROM fact_sales
    JOIN dim_customer c USING (customer_key)
    JOIN dim_billing_location b USING (billing_location_key)
    GROUP BY ALL
)
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY customer_country), 0) AS share
FROM pairs
