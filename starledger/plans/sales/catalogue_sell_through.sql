WITH sold AS (
    SELECT DISTINCT track_key AS sold_key, year
    FROM fact_sales LEFT JOIN dim_date USING (date_key)
    WHERE quantity > 0
)
SELECT artist_name, count(DISTINCT track_key) AS tracks,
       count(DISTINCT track_key) FILTER (year = 2010) AS sold_in_year,
       count(DISTINCT track_key) FILTER (sold_key IS NULL) AS never_sold,
       sold_in_year / tracks AS sell_through
FROM dim_track LEFT JOIN sold ON sold_key = track_key
GROUP BY artist_name
