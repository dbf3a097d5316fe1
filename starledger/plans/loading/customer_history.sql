WITH edits AS (
    SELECT * FROM customer_updates
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM edits
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY changed_at)
    QUALIFY row_number() OVER timeline = 1
        OR first_name IS DISTINCT FROM lag(first_name) OVER timeline
        OR last_name IS DISTINCT FROM lag(last_name) OVER timeline
        OR country IS DISTINCT FROM lag(country) OVER timeline
)
SELECT customer_id, (row_number() OVER versions)::INT AS version, first_name, last_name, country,
       changed_at AS valid_from, lead(changed_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY customer_id ORDER BY changed_at)
