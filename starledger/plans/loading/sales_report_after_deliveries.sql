WITH records AS (
    SELECT [nullif(trim(field, ' '), '') FOR field IN string_split(body, ',')] AS fields
    FROM (SELECT DISTINCT record_id, body FROM sales_feed)
    WHERE regexp_full_match(
        body, '( *(-?[0-9]{1,18})? *,){5} *(-?[0-9]{1,9})? *, *(-?[0-9]{1,14}(\.[0-9]{1,4})?)? *'
    )
), latest AS (
    SELECT DISTINCT * FROM invoice_revisions
    QUALIFY revision = max(revision) OVER (PARTITION BY invoice_id)
), delivered AS (
    SELECT invoice_id, customer_key, track_key, quantity, line_total FROM fact_sales
    UNION ALL
    SELECT fields[1]::BIGINT, fields[2]::BIGINT, fields[3]::BIGINT, fields[6]::INT,
           fields[7]::DECIMAL(18, 4)
    FROM records
), lines AS (
    SELECT * FROM delivered ANTI JOIN latest USING (invoice_id)
    UNION ALL
    SELECT invoice_id, customer_key, track_key, quantity, line_total FROM latest WHERE NOT voided
), edits AS (
    SELECT customer_id, first_name, last_name, country FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
), customers AS (
    SELECT * FROM dim_customer ANTI JOIN edits USING (customer_id)
    UNION ALL
    SELECT customer_key, edits.* FROM dim_customer JOIN edits USING (customer_id)
), tracks AS (
    SELECT track_key,
           CASE WHEN count(DISTINCT genre_name) = 1 THEN min(genre_name) END AS genre,
           CASE WHEN count(DISTINCT artist_name) = 1 THEN min(artist_name) END AS artist
    FROM (SELECT * FROM dim_track UNION ALL BY NAME SELECT track_key FROM lines)
    GROUP BY ALL
), labelled AS (
    SELECT 'customer' AS report, customer_id, first_name, last_name, country AS label, lines.*
    FROM lines JOIN customers USING (customer_key)
    UNION ALL BY NAME
    SELECT 'genre' AS report, genre AS label, lines.* FROM lines JOIN tracks USING (track_key)
    UNION ALL BY NAME
    SELECT 'artist' AS report, artist AS label, lines.* FROM lines JOIN tracks USING (track_key)
    UNION ALL BY NAME
    SELECT 'customer_country' AS report, country AS label, lines.*
    FROM lines JOIN customers USING (customer_key)
)
SELECT report, customer_id, first_name, last_name, label,
       CASE WHEN report = 'customer' THEN count(DISTINCT invoice_id) END AS invoices,
       sum(quantity)::BIGINT AS units,
       sum(line_total)::DECIMAL(14, 2) AS amount
FROM labelled
GROUP BY report, customer_id, first_name, last_name, label
