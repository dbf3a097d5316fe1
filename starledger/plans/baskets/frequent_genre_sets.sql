WITH RECURSIVE baskets AS (
    SELECT DISTINCT invoice_id, genre_name
    FROM fact_sales JOIN dim_track USING (track_key)
    WHERE invoice_id IS NOT NULL AND quantity > 0 AND genre_name IS NOT NULL
), total AS (
    SELECT count(DISTINCT invoice_id) FROM baskets
), found (invoice_id, genres) AS (
    SELECT DISTINCT invoice_id, []::VARCHAR[] FROM baskets
    UNION ALL
    SELECT invoice_id, list_append(genres, genre_name)
    FROM found JOIN baskets USING (invoice_id)
    WHERE len(genres) = 0 OR genre_name > genres[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY genres, genre_name) >= (FROM total)
)
SELECT genres, len(genres)::INT AS set_size, count(*) AS baskets, count(*) / (FROM total) AS support
FROM found
WHERE len(genres) > 0
GROUP BY genres
