SELECT update_id, u.customer_id, count(customer_key) AS matches,
       CASE count(customer_key) WHEN 0 THEN 'missing' WHEN 1 THEN 'found' ELSE 'ambiguous' END
           AS status,
       CASE count(customer_key) WHEN 1 THEN min(customer_key) END AS customer_key
FROM (SELECT DISTINCT update_id, customer_id FROM customer_updates) u
LEFT JOIN dim_customer USING (customer_id)
GROUP BY update_id, u.customer_id
