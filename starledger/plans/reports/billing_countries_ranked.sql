WITH report AS (
    SELECT country, sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(14, 2) AS amount
    FROM fact_sales JOIN dim_billing_location USING (billing_location_key)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, country NULLS FIRST) AS position, *
FROM report
ORDER BY position
