WITH yearly AS (
    SELECT genre_name, year,
           sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(28, 4) AS amount
    FROM fact_sales JOIN dim_track USING (track_key) JOIN dim_date USING (date_key)
    GROUP BY ALL
)
SELECT y.*, p.amount AS previous_amount,
       CASE WHEN p.amount > 0 THEN (y.amount - p.amount) / p.amount END AS growth,
       y.amount / nullif(sum(y.amount) OVER (PARTITION BY y.year), 0) AS share
FROM yearly y
LEFT JOIN yearly p ON p.genre_name IS NOT DISTINCT FROM y.genre_name AND p.year = y.year - 1
