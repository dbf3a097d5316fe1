SELECT customer_key, customer_id, first_name, last_name, country FROM dim_customer
