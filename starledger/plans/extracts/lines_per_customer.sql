SELECT customer_id, first_name, last_name, country, count(*) AS lines
FROM fact_sales JOIN dim_customer USING (customer_key)
GROUP BY ALL
