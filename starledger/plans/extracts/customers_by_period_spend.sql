WITH in_period AS (
    SELECT customer_key, sum(line_total) AS spend
    FROM fact_sales JOIN dim_date USING (date_key)
    WHERE date BETWEEN DATE '2009-01-01' AND DATE '2010-12-31'
    GROUP BY ALL
)
SELECT c.*
FROM (SELECT DISTINCT * FROM dim_customer) c JOIN in_period USING (customer_key)
ORDER BY spend DESC NULLS LAST, customer_key, customer_id NULLS FIRST, first_name NULLS FIRST,
         last_name NULLS FIRST, country NULLS FIRST
