SELECT invoice_id,
       CASE WHEN count(DISTINCT f.customer_key) = 1 THEN min(f.customer_key) END AS customer_key,
       CASE WHEN count(DISTINCT f.date_key) = 1 THEN min(f.date_key) END AS date_key,
       CASE WHEN count(DISTINCT f.billing_location_key) = 1 THEN min(f.billing_location_key) END
           AS billing_location_key,
       count(DISTINCT f.customer_key) > 1
           OR count(DISTINCT f.date_key) > 1
           OR count(DISTINCT f.billing_location_key) > 1 AS conflicting,
       count(*) AS lines, count(DISTINCT track_key) AS tracks,
       sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(28, 4) AS amount
FROM fact_sales f
WHERE invoice_id IS NOT NULL
GROUP BY invoice_id
