WITH RECURSIVE regular AS (
    SELECT customer_key, billing_location_key
    FROM fact_sales
    WHERE customer_key IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT invoice_id) >= 2
), reach (customer_key, relative) AS (
    SELECT customer_key, customer_key FROM fact_sales WHERE customer_key IS NOT NULL
    UNION
    SELECT reach.customer_key, b.customer_key
    FROM reach
    JOIN regular a ON a.customer_key = relative
    JOIN regular b USING (billing_location_key)
)
SELECT customer_key, min(relative) AS household_key, count(*) AS household_size
FROM reach
GROUP BY ALL
