WITH latest AS (
    SELECT DISTINCT * FROM invoice_revisions
    QUALIFY revision = max(revision) OVER (PARTITION BY invoice_id)
), moves AS (
    SELECT invoice_id, date_key, line_total AS removed
    FROM fact_sales SEMI JOIN latest USING (invoice_id)
    UNION ALL BY NAME
    SELECT invoice_id, date_key, line_total AS added FROM latest WHERE NOT voided
)
SELECT year, count(DISTINCT invoice_id) AS invoices,
       coalesce(sum(removed), 0)::DECIMAL(28, 4) AS removed_amount,
       coalesce(sum(added), 0)::DECIMAL(28, 4) AS added_amount,
       (added_amount - removed_amount)::DECIMAL(28, 4) AS change
FROM moves LEFT JOIN dim_date USING (date_key)
GROUP BY year
