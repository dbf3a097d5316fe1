WITH split AS (
    SELECT record_id, body, [trim(field, ' ') FOR field IN string_split(body, ',')] AS fields
    FROM (SELECT DISTINCT record_id, body FROM sales_feed)
), judged AS (
    SELECT record_id,
           CASE
               WHEN body IS NULL OR trim(body, ' ') = '' THEN 'empty'
               WHEN len(fields) <> 7 THEN 'field_count'
               WHEN list_bool_and([regexp_full_match(k, '(-?[0-9]{1,18})?') FOR k IN fields[1:5]])
                   AND regexp_full_match(fields[6], '(-?[0-9]{1,9})?')
                   AND regexp_full_match(fields[7], '(-?[0-9]{1,14}(\.[0-9]{1,4})?)?')
                   THEN 'accepted'
               ELSE 'bad_value'
           END AS status,
           CASE WHEN status = 'accepted' THEN fields END AS good
    FROM split
)
SELECT record_id, status,
       nullif(good[1], '')::BIGINT AS invoice_id,
       nullif(good[2], '')::BIGINT AS customer_key,
       nullif(good[3], '')::BIGINT AS track_key,
       nullif(good[4], '')::BIGINT AS date_key,
       nullif(good[5], '')::BIGINT AS billing_location_key,
       nullif(good[6], '')::INT AS quantity,
       nullif(good[7], '')::DECIMAL(18, 4) AS line_total
FROM judged
