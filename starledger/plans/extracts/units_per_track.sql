SELECT track_key, sum(quantity)::BIGINT AS units FROM fact_sales GROUP BY ALL
