SELECT invoice_id,
       (SELECT min(country) FROM dim_customer c WHERE c.customer_key = f.customer_key
        HAVING count(DISTINCT country) = 1) AS customer_country,
       (SELECT min(country) FROM dim_billing_location b
        WHERE b.billing_location_key = f.billing_location_key
        HAVING count(DISTINCT country) = 1) AS billing_country,
       line_total AS amount
FROM fact_sales f
