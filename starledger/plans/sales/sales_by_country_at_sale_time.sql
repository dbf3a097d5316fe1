WITH edits AS (
    SELECT * FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
), sold AS (
    SELECT * FROM fact_sales JOIN dim_customer USING (customer_key) JOIN dim_date USING (date_key)
), placed AS (
    SELECT year, quantity, line_total, s.country AS registered,
           CASE WHEN e.update_id IS NULL THEN s.country ELSE e.country END AS country
    FROM sold s
    ASOF LEFT JOIN edits e ON s.customer_id = e.customer_id AND s.date::TIMESTAMP >= e.changed_at
)
SELECT year, country, count(*) AS lines,
       count(*) FILTER (country IS DISTINCT FROM registered) AS moved_lines,
       sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(28, 4) AS amount
FROM placed
GROUP BY year, country
