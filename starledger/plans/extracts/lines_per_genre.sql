SELECT genre_name, count(*) AS lines
FROM fact_sales JOIN dim_track USING (track_key)
GROUP BY ALL
