WITH winners AS (
    SELECT * FROM customer_updates
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
), used_keys AS (
    SELECT customer_key FROM dim_customer
    UNION SELECT customer_key FROM fact_sales
    UNION SELECT 0
)
SELECT *, 'unchanged' AS action
FROM dim_customer ANTI JOIN winners USING (customer_id)
UNION ALL
SELECT customer_key, customer_id, w.first_name, w.last_name, w.country,
       CASE
           WHEN w.first_name IS DISTINCT FROM c.first_name
               OR w.last_name IS DISTINCT FROM c.last_name
               OR w.country IS DISTINCT FROM c.country THEN 'updated'
           ELSE 'unchanged'
       END
FROM dim_customer c JOIN winners w USING (customer_id)
UNION ALL
SELECT (SELECT max(customer_key) FROM used_keys WHERE customer_key < (1::BIGINT << 62))
           + row_number() OVER (ORDER BY customer_id),
       customer_id, first_name, last_name, country, 'inserted'
FROM winners ANTI JOIN dim_customer USING (customer_id)
