WITH audiences AS (
    SELECT DISTINCT customer_key, artist_name
    FROM fact_sales JOIN dim_track USING (track_key)
    WHERE customer_key IS NOT NULL AND quantity > 0 AND artist_name IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY artist_name) AS buyers FROM audiences QUALIFY buyers >= 10
)
SELECT a.artist_name AS artist_a, b.artist_name AS artist_b, count(*) AS shared_buyers,
       count(*) / (a.buyers + b.buyers - count(*)) AS similarity
FROM counted a JOIN counted b ON a.customer_key = b.customer_key AND a.artist_name < b.artist_name
GROUP BY a.artist_name, b.artist_name, a.buyers, b.buyers
HAVING 10 * count(*) >= 3 * (a.buyers + b.buyers - count(*))
