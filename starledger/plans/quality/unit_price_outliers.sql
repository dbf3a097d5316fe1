WITH priced AS (
    -- Whole ten-thousandths, because dividing decimals would go through floating point.
    SELECT invoice_id, track_key, quantity, line_total,
           (((line_total::DECIMAL(28, 4) * 20000)::HUGEINT + quantity) // (2::BIGINT * quantity)
               * 0.0001)::DECIMAL(18, 4) AS unit_price
    FROM fact_sales
    WHERE track_key IS NOT NULL AND quantity > 0 AND line_total > 0
), medians AS (
    SELECT track_key, unit_price AS median_price
    FROM priced
    QUALIFY row_number() OVER (PARTITION BY track_key ORDER BY unit_price)
        = (count(*) OVER (PARTITION BY track_key) + 1) // 2
)
SELECT priced.*, median_price
FROM priced JOIN medians USING (track_key)
WHERE unit_price > 5::BIGINT * median_price OR median_price > 5::BIGINT * unit_price
