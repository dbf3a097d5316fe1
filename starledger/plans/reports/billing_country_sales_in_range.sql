SELECT country, sum(line_total)::DECIMAL(28, 4) AS amount
FROM fact_sales JOIN dim_billing_location USING (billing_location_key) JOIN dim_date USING (date_key)
WHERE date BETWEEN DATE '2009-01-01' AND DATE '2010-12-31'
GROUP BY ALL
ORDER BY amount DESC NULLS LAST, country NULLS FIRST
