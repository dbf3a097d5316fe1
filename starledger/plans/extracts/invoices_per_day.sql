SELECT date_key, count(DISTINCT invoice_id) AS invoices, sum(quantity)::BIGINT AS units
FROM fact_sales
GROUP BY ALL
