WITH split AS (
    SELECT sent_at, [trim(field, ' ') FOR field IN string_split(body, ',')] AS fields
    FROM (SELECT DISTINCT * FROM sales_feed)
), judged AS (
    SELECT sent_at,
           CASE
               WHEN len(fields) = 7
                   AND list_bool_and([regexp_full_match(k, '(-?[0-9]{1,18})?') FOR k IN fields[1:5]])
                   AND regexp_full_match(fields[6], '(-?[0-9]{1,9})?')
                   AND regexp_full_match(fields[7], '(-?[0-9]{1,14}(\.[0-9]{1,4})?)?')
                   THEN fields
           END AS good
    FROM split
)
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS records,
       count(*) - count(good) AS rejected,
       sum(nullif(good[6], '')::INT)::BIGINT AS units,
       sum(nullif(good[7], '')::DECIMAL(18, 4))::DECIMAL(28, 4) AS amount
FROM judged
GROUP BY ALL
