WITH latest AS (
    SELECT DISTINCT * FROM invoice_revisions
    QUALIFY revision = max(revision) OVER (PARTITION BY invoice_id)
)
SELECT invoice_id, revision, bool_and(voided) AS cancelled, count(*) FILTER (NOT voided) AS lines,
       (sum(quantity) FILTER (NOT voided))::BIGINT AS units,
       (sum(line_total) FILTER (NOT voided))::DECIMAL(28, 4) AS amount
FROM latest
GROUP BY ALL
