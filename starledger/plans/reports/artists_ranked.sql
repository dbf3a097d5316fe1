WITH report AS (
    SELECT artist_name, sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(14, 2) AS amount
    FROM fact_sales JOIN dim_track USING (track_key)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, artist_name NULLS FIRST) AS position, *
FROM report
ORDER BY position
