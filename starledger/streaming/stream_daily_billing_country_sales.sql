SELECT date, country, count(*) AS lines,
       sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(28, 4) AS amount
FROM fact_sales JOIN dim_billing_location USING (billing_location_key) JOIN dim_date USING (date_key)
GROUP BY ALL
