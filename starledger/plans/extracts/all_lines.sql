SELECT invoice_id, customer_key, track_key, date_key, billing_location_key, quantity, line_total
FROM fact_sales
