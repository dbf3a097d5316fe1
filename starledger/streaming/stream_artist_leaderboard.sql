WITH artists AS (
    SELECT artist_name, sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(14, 2) AS amount
    FROM fact_sales JOIN dim_track USING (track_key)
    WHERE artist_name IS NOT NULL
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY amount DESC NULLS LAST, artist_name))::INT AS position, *
FROM artists
QUALIFY position <= 100
