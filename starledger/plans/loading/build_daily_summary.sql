WITH labelled AS (
    SELECT 'genre' AS report, genre_name AS label, f.*
    FROM fact_sales f JOIN dim_track USING (track_key)
    UNION ALL
    SELECT 'artist', artist_name, f.* FROM fact_sales f JOIN dim_track USING (track_key)
    UNION ALL
    SELECT 'customer_country', country, f.* FROM fact_sales f JOIN dim_customer USING (customer_key)
    UNION ALL
    SELECT 'billing_country', country, f.*
    FROM fact_sales f JOIN dim_billing_location USING (billing_location_key)
)
SELECT report, label, date_key, count(*) AS lines,
       sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(28, 4) AS amount
FROM labelled
GROUP BY ALL
