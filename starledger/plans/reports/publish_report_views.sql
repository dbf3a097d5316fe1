WITH by_customer AS (
    SELECT sum(quantity) AS units, sum(line_total)::DECIMAL(14, 2) AS amount
    FROM fact_sales JOIN dim_customer USING (customer_key)
    GROUP BY customer_id, first_name, last_name, country
), by_genre AS (
    SELECT sum(quantity) AS units, sum(line_total)::DECIMAL(14, 2) AS amount
    FROM fact_sales JOIN dim_track USING (track_key)
    GROUP BY genre_name
), by_artist AS (
    SELECT sum(quantity) AS units, sum(line_total)::DECIMAL(14, 2) AS amount
    FROM fact_sales JOIN dim_track USING (track_key)
    GROUP BY artist_name
), by_home AS (
    SELECT sum(quantity) AS units, sum(line_total)::DECIMAL(14, 2) AS amount
    FROM fact_sales JOIN dim_customer USING (customer_key)
    GROUP BY country
), by_billing AS (
    SELECT sum(quantity) AS units, sum(line_total)::DECIMAL(14, 2) AS amount
    FROM fact_sales JOIN dim_billing_location USING (billing_location_key)
    GROUP BY country
), totals (view_name, row_count, units, amount) AS (
    SELECT 'vw_sales_by_customer', count(*), sum(units), sum(amount) FROM by_customer
    UNION ALL
    SELECT 'vw_sales_by_genre', count(*), sum(units), sum(amount) FROM by_genre
    UNION ALL
    SELECT 'vw_sales_by_artist', count(*), sum(units), sum(amount) FROM by_artist
    UNION ALL
    SELECT 'vw_sales_by_customer_country', count(*), sum(units), sum(amount) FROM by_home
    UNION ALL
    SELECT 'vw_sales_by_billing_country', count(*), sum(units), sum(amount) FROM by_billing
)
SELECT view_name, row_count, units::BIGINT AS units, amount::DECIMAL(24, 2) AS amount
FROM totals
