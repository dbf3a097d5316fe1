SELECT track_key,
       CASE WHEN count(DISTINCT t.genre_name) = 1 THEN min(t.genre_name) END AS genre_name,
       CASE WHEN count(DISTINCT t.artist_name) = 1 THEN min(t.artist_name) END AS artist_name,
       count(*) AS source_rows,
       CASE
           WHEN count(DISTINCT t.genre_name) > 1 OR count(DISTINCT t.artist_name) > 1
               THEN 'conflict'
           WHEN count(*) > 1 THEN 'merged'
           ELSE 'kept'
       END AS status
FROM dim_track t
GROUP BY track_key
UNION ALL
SELECT DISTINCT track_key, NULL, NULL, 0, 'placeholder'
FROM fact_sales ANTI JOIN dim_track USING (track_key)
WHERE track_key IS NOT NULL
