WITH report AS (
    SELECT customer_id, first_name, last_name, country,
           count(DISTINCT invoice_id) AS invoices,
           sum(quantity)::BIGINT AS units,
           sum(line_total)::DECIMAL(14, 2) AS amount
    FROM fact_sales JOIN dim_customer USING (customer_key)
    GROUP BY ALL
)
SELECT row_number() OVER (
           ORDER BY amount DESC NULLS LAST, customer_id NULLS FIRST, first_name NULLS FIRST,
                    last_name NULLS FIRST, country NULLS FIRST
       ) AS position, *
FROM report
ORDER BY position
