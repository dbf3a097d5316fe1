SELECT year, count(*) AS lines, count(DISTINCT invoice_id) AS invoices,
       sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(28, 4) AS amount
FROM fact_sales LEFT JOIN dim_date USING (date_key)
GROUP BY ALL
