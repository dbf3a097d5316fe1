SELECT artist_name, sum(line_total)::DECIMAL(28, 4) AS amount
FROM fact_sales JOIN dim_track USING (track_key) JOIN dim_date USING (date_key)
WHERE year = 2010
GROUP BY ALL
ORDER BY amount DESC NULLS LAST, artist_name NULLS FIRST
