WITH labelled AS (
    SELECT 'customer' AS report, customer_id, first_name, last_name, country AS label, f.*
    FROM fact_sales f JOIN dim_customer USING (customer_key)
    UNION ALL BY NAME
    SELECT 'genre' AS report, genre_name AS label, f.*
    FROM fact_sales f JOIN dim_track USING (track_key)
    UNION ALL BY NAME
    SELECT 'artist' AS report, artist_name AS label, f.*
    FROM fact_sales f JOIN dim_track USING (track_key)
    UNION ALL BY NAME
    SELECT 'customer_country' AS report, country AS label, f.*
    FROM fact_sales f JOIN dim_customer USING (customer_key)
    UNION ALL BY NAME
    SELECT 'billing_country' AS report, country AS label, f.*
    FROM fact_sales f JOIN dim_billing_location USING (billing_location_key)
)
SELECT report, customer_id, first_name, last_name, label,
       CASE WHEN report = 'customer' THEN count(DISTINCT invoice_id) END AS invoices,
       sum(quantity)::BIGINT AS units,
       sum(line_total)::DECIMAL(14, 2) AS amount
FROM labelled
WHERE date_key BETWEEN 20090101 AND 20101231
GROUP BY report, customer_id, first_name, last_name, label
