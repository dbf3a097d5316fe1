WITH holders AS (
    SELECT 'customer_key' AS key_column, customer_key AS key_value, customer_key AS surrogate,
           to_json(d)::VARCHAR AS content
    FROM dim_customer d
    UNION ALL
    SELECT 'customer_id', customer_id, customer_key, to_json(d)::VARCHAR FROM dim_customer d
    UNION ALL
    SELECT 'track_key', track_key, track_key, to_json(d)::VARCHAR FROM dim_track d
    UNION ALL
    SELECT 'billing_location_key', billing_location_key, billing_location_key, to_json(d)::VARCHAR
    FROM dim_billing_location d
), pointers AS (
    SELECT unnest(['customer_key', 'customer_id', 'track_key', 'billing_location_key'])
               AS key_column,
           unnest([customer_key, customer_key, track_key, billing_location_key]) AS surrogate
    FROM fact_sales
), repeated AS (
    SELECT key_column, key_value, count(*) AS row_count, count(DISTINCT content) AS variants
    FROM holders
    WHERE key_value IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
), used AS (
    SELECT key_column, key_value, count(*) AS lines
    FROM (SELECT DISTINCT key_column, key_value, surrogate FROM holders)
    JOIN pointers USING (key_column, surrogate)
    GROUP BY ALL
)
SELECT repeated.*, coalesce(lines, 0) AS fact_lines
FROM repeated LEFT JOIN used USING (key_column, key_value)
