WITH latest AS (
    SELECT DISTINCT * FROM invoice_revisions
    QUALIFY revision = max(revision) OVER (PARTITION BY invoice_id)
)
SELECT *, NULL::INT AS revision
FROM fact_sales ANTI JOIN latest USING (invoice_id)
UNION ALL
SELECT invoice_id, customer_key, track_key, date_key, billing_location_key, quantity, line_total,
       revision
FROM latest
WHERE NOT voided
