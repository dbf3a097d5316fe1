WITH unambiguous AS (
    SELECT * FROM dim_customer
    WHERE customer_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
), days AS (
    SELECT * FROM dim_date WHERE date BETWEEN DATE '2009-01-01' AND DATE '2010-12-31'
)
SELECT customer_id, first_name, last_name, country,
       count(DISTINCT invoice_id) AS invoices,
       sum(quantity)::BIGINT AS units,
       sum(line_total)::DECIMAL(14, 2) AS amount,
       (sum(line_total) FILTER (date IS NOT NULL))::DECIMAL(28, 4) AS period_amount
FROM fact_sales JOIN unambiguous USING (customer_key) LEFT JOIN days USING (date_key)
GROUP BY ALL
HAVING count(date) > 0
