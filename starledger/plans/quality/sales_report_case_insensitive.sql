WITH texts AS (
    SELECT unnest(['first', 'last', 'country']) AS kind,
           unnest([first_name, last_name, country]) AS spelling
    FROM dim_customer
    UNION ALL
    SELECT unnest(['genre', 'artist']), unnest([genre_name, artist_name]) FROM dim_track
), spellings AS (
    SELECT kind, spelling,
           first_value(spelling) OVER (
               PARTITION BY kind, rtrim(lower(spelling), ' ') ORDER BY count(*) DESC, spelling
           ) AS usual
    FROM texts
    GROUP BY kind, spelling
), customers AS (
    SELECT customer_key, customer_id,
           (SELECT usual FROM spellings WHERE kind = 'first' AND spelling = c.first_name) AS first_name,
           (SELECT usual FROM spellings WHERE kind = 'last' AND spelling = c.last_name) AS last_name,
           (SELECT usual FROM spellings WHERE kind = 'country' AND spelling = c.country) AS label
    FROM dim_customer c
), labelled AS (
    SELECT 'customer' AS report, * FROM fact_sales JOIN customers USING (customer_key)
    UNION ALL BY NAME
    SELECT 'customer_country' AS report, label, f.* FROM fact_sales f JOIN customers USING (customer_key)
    UNION ALL BY NAME
    SELECT 'genre' AS report, usual AS label, f.*
    FROM fact_sales f
    JOIN dim_track USING (track_key)
    LEFT JOIN (SELECT * FROM spellings WHERE kind = 'genre') ON spelling = genre_name
    UNION ALL BY NAME
    SELECT 'artist' AS report, usual AS label, f.*
    FROM fact_sales f
    JOIN dim_track USING (track_key)
    LEFT JOIN (SELECT * FROM spellings WHERE kind = 'artist') ON spelling = artist_name
)
SELECT report, customer_id, first_name, last_name, label,
       CASE WHEN report = 'customer' THEN count(DISTINCT invoice_id) END AS invoices,
       sum(quantity)::BIGINT AS units,
       sum(line_total)::DECIMAL(14, 2) AS amount
FROM labelled
GROUP BY report, customer_id, first_name, last_name, label
