SELECT billing_location_key, sum(line_total)::DECIMAL(28, 4) AS amount FROM fact_sales GROUP BY ALL
