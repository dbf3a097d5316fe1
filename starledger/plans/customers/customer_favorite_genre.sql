WITH bought AS (
    SELECT customer_key, genre_name, sum(quantity)::BIGINT AS units
    FROM fact_sales JOIN dim_track USING (track_key)
    WHERE customer_key IS NOT NULL AND quantity > 0 AND genre_name IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER buyer AS genres, units / sum(units) OVER buyer AS share
FROM bought
WINDOW buyer AS (PARTITION BY customer_key)
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY units DESC, genre_name) = 1
