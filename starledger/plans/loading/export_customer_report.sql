SELECT year, customer_id, first_name, last_name, country,
       count(DISTINCT invoice_id) AS invoices,
       sum(quantity)::BIGINT AS units,
       sum(line_total)::DECIMAL(14, 2) AS amount
FROM fact_sales JOIN dim_customer USING (customer_key) JOIN dim_date USING (date_key)
GROUP BY ALL
