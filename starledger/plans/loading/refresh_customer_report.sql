WITH latest AS (
    SELECT DISTINCT * FROM invoice_revisions
    QUALIFY revision = max(revision) OVER (PARTITION BY invoice_id)
), revised AS (
    SELECT invoice_id, customer_key, quantity, line_total
    FROM fact_sales ANTI JOIN latest USING (invoice_id)
    UNION ALL
    SELECT invoice_id, customer_key, quantity, line_total FROM latest WHERE NOT voided
)
SELECT customer_id, first_name, last_name, country,
       count(DISTINCT invoice_id) AS invoices,
       sum(quantity)::BIGINT AS units,
       sum(line_total)::DECIMAL(14, 2) AS amount
FROM revised JOIN dim_customer USING (customer_key)
GROUP BY ALL
