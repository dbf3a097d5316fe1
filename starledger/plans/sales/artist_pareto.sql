WITH earners AS (
    SELECT artist_name, sum(line_total)::DECIMAL(28, 4) AS amount
    FROM fact_sales JOIN dim_track USING (track_key)
    WHERE artist_name IS NOT NULL
    GROUP BY ALL
    HAVING sum(line_total) > 0
)
SELECT row_number() OVER best_first AS position, artist_name, amount,
       (sum(amount) OVER best_first)::DECIMAL(28, 4) AS running_amount,
       sum(amount) OVER best_first / sum(amount) OVER () AS running_share,
       sum(amount) OVER best_first - amount < 0.8 * sum(amount) OVER () AS in_head
FROM earners
WINDOW best_first AS (ORDER BY amount DESC, artist_name)
