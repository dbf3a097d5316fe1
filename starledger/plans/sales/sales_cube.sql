SELECT grouping(year) = 1 AS all_years,
       grouping(genre_name) = 1 AS all_genres,
       grouping(country) = 1 AS all_countries,
       year, genre_name, country, count(DISTINCT invoice_id) AS invoices,
       sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(28, 4) AS amount
FROM fact_sales
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_track USING (track_key)
LEFT JOIN dim_billing_location USING (billing_location_key)
GROUP BY CUBE (year, genre_name, country)
HAVING count(*) > 0
