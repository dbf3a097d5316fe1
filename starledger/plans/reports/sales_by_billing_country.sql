SELECT country, sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(14, 2) AS amount
FROM fact_sales JOIN dim_billing_location USING (billing_location_key)
GROUP BY ALL
