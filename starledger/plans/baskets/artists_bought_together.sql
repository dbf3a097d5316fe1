WITH baskets AS (
    SELECT DISTINCT invoice_id, artist_name
    FROM fact_sales JOIN dim_track USING (track_key)
    WHERE invoice_id IS NOT NULL AND quantity > 0 AND artist_name IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY artist_name) AS baskets FROM baskets
)
SELECT a.artist_name AS artist_a, b.artist_name AS artist_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT invoice_id) FROM baskets) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.invoice_id = b.invoice_id AND a.artist_name < b.artist_name
GROUP BY a.artist_name, b.artist_name, a.baskets, b.baskets
HAVING count(*) >= 5
