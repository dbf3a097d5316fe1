WITH matched AS (
    SELECT unnest(['customer', 'customer_country']) AS report, line_total,
           (SELECT count(*) FROM dim_customer d WHERE d.customer_key = f.customer_key) AS matches
    FROM fact_sales f
    UNION ALL
    SELECT unnest(['genre', 'artist']), line_total,
           (SELECT count(*) FROM dim_track d WHERE d.track_key = f.track_key)
    FROM fact_sales f
    UNION ALL
    SELECT 'billing_country', line_total,
           (SELECT count(*) FROM dim_billing_location d
            WHERE d.billing_location_key = f.billing_location_key)
    FROM fact_sales f
), report_rows AS (
    SELECT 'customer' AS report, sum(line_total) AS amount
    FROM fact_sales JOIN dim_customer USING (customer_key)
    GROUP BY customer_id, first_name, last_name, country
    UNION ALL
    SELECT 'customer_country', sum(line_total)
    FROM fact_sales JOIN dim_customer USING (customer_key) GROUP BY country
    UNION ALL
    SELECT 'genre', sum(line_total)
    FROM fact_sales JOIN dim_track USING (track_key) GROUP BY genre_name
    UNION ALL
    SELECT 'artist', sum(line_total)
    FROM fact_sales JOIN dim_track USING (track_key) GROUP BY artist_name
    UNION ALL
    SELECT 'billing_country', sum(line_total)
    FROM fact_sales JOIN dim_billing_location USING (billing_location_key) GROUP BY country
)
SELECT report,
       coalesce(sum(line_total), 0)::DECIMAL(28, 4) AS fact_amount,
       coalesce(sum(line_total) FILTER (matches = 0), 0)::DECIMAL(28, 4) AS dropped_amount,
       coalesce(sum(line_total * (matches - 1)) FILTER (matches > 0), 0)::DECIMAL(28, 4)
           AS multiplied_amount,
       coalesce(sum(round(amount, 2) - amount), 0)::DECIMAL(28, 4) AS rounding_amount,
       coalesce(sum(round(amount, 2)), 0)::DECIMAL(28, 4) AS report_amount
FROM (SELECT * FROM matched UNION ALL BY NAME SELECT * FROM report_rows)
GROUP BY report
