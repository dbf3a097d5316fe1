SELECT track_key, date_key, f.* EXCLUDE (track_key, date_key), date, year, genre_name, artist_name
FROM fact_sales f JOIN dim_date USING (date_key) JOIN dim_track USING (track_key)
