WITH orphans AS (
    SELECT 'dim_customer' AS dimension, customer_key AS key_value, *
    FROM fact_sales ANTI JOIN dim_customer USING (customer_key)
    UNION ALL
    SELECT 'dim_track', track_key, * FROM fact_sales ANTI JOIN dim_track USING (track_key)
    UNION ALL
    SELECT 'dim_date', date_key, * FROM fact_sales ANTI JOIN dim_date USING (date_key)
    UNION ALL
    SELECT 'dim_billing_location', billing_location_key, *
    FROM fact_sales ANTI JOIN dim_billing_location USING (billing_location_key)
)
SELECT dimension, key_value, count(*) AS lines, count(DISTINCT invoice_id) AS invoices,
       sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(28, 4) AS amount
FROM orphans
GROUP BY ALL
