SELECT track_key, f.* EXCLUDE (track_key), genre_name, artist_name
FROM fact_sales f JOIN dim_track USING (track_key)
