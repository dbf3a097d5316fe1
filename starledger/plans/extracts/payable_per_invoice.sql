SELECT invoice_id,
       sum(line_total)::DECIMAL(28, 4) AS amount,
       sum(line_total)::DECIMAL(14, 2) AS payable
FROM fact_sales
WHERE invoice_id IS NOT NULL
GROUP BY ALL
