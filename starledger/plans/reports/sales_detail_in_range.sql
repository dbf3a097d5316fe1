SELECT invoice_id, date, customer_key, customer_id, first_name, last_name,
       c.country AS customer_country, track_key, genre_name, artist_name,
       b.country AS billing_country, quantity, line_total
FROM fact_sales
JOIN dim_date USING (date_key)
LEFT JOIN dim_customer c USING (customer_key)
LEFT JOIN dim_track USING (track_key)
LEFT JOIN dim_billing_location b USING (billing_location_key)
WHERE date BETWEEN DATE '2009-01-01' AND DATE '2010-12-31'
