SELECT * FROM dim_track WHERE track_key IN (SELECT track_key FROM fact_sales)
