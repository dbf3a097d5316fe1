SELECT billing_location_key, country FROM dim_billing_location
