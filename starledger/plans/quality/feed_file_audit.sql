WITH records AS (
    SELECT *, count(*) AS deliveries FROM sales_feed GROUP BY ALL
), parsed AS (
    SELECT file_name, deliveries,
           CASE WHEN regexp_full_match(
               body,
               '( *(-?[0-9]{1,18})? *,){5} *(-?[0-9]{1,9})? *, *(-?[0-9]{1,14}(\.[0-9]{1,4})?)? *'
           ) THEN [nullif(trim(field, ' '), '') FOR field IN string_split(body, ',')] END AS fields,
           CASE WHEN fields[4]::BIGINT BETWEEN 10000101 AND 99991231
               THEN sent_at::DATE - try_strptime(fields[4]::BIGINT::VARCHAR, '%Y%m%d')::DATE
           END AS days_late
    FROM records
)
SELECT file_name, count(*) AS records,
       count(*) FILTER (deliveries > 1) AS redelivered,
       count(*) FILTER (fields IS NULL) AS rejected,
       count(*) FILTER (days_late > 0) AS late_lines,
       max(days_late)::INT AS max_days_late,
       sum(fields[7]::DECIMAL(18, 4))::DECIMAL(28, 4) AS amount
FROM parsed
GROUP BY ALL
