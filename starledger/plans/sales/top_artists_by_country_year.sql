WITH totals AS (
    SELECT country, year, artist_name,
           sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(28, 4) AS amount
    FROM fact_sales
    JOIN dim_track USING (track_key)
    JOIN dim_billing_location USING (billing_location_key)
    JOIN dim_date USING (date_key)
    WHERE artist_name IS NOT NULL
    GROUP BY ALL
)
SELECT country, year, (row_number() OVER market)::INT AS position, artist_name, units, amount
FROM totals
WINDOW market AS (PARTITION BY country, year ORDER BY amount DESC NULLS LAST, artist_name)
QUALIFY position <= 10
