WITH unambiguous AS (
    SELECT * FROM dim_customer
    WHERE customer_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
), all_time AS (
    SELECT customer_key,
           count(DISTINCT invoice_id) AS invoices,
           sum(quantity)::BIGINT AS units,
           sum(line_total)::DECIMAL(14, 2) AS amount
    FROM fact_sales
    GROUP BY ALL
), in_period AS (
    SELECT customer_key, sum(line_total) AS spend
    FROM fact_sales JOIN dim_date USING (date_key)
    WHERE date BETWEEN DATE '2009-01-01' AND DATE '2010-12-31'
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY spend DESC NULLS LAST, customer_id) AS position,
       customer_id, first_name, last_name, country, invoices, units, amount
FROM unambiguous JOIN all_time USING (customer_key) JOIN in_period USING (customer_key)
ORDER BY position
