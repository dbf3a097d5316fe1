WITH invoice_values AS (
    SELECT country, invoice_id, sum(line_total)::DECIMAL(28, 4) AS amount
    FROM fact_sales JOIN dim_billing_location USING (billing_location_key)
    WHERE invoice_id IS NOT NULL AND line_total IS NOT NULL
    GROUP BY ALL
), sorted AS (
    SELECT country, count(*) AS invoices, sum(amount) AS total,
           list(amount ORDER BY amount) AS amounts
    FROM invoice_values
    GROUP BY ALL
)
SELECT country, invoices, total / invoices AS mean_value,
       amounts[(50 * invoices + 99) // 100] AS p50,
       amounts[(90 * invoices + 99) // 100] AS p90,
       amounts[(99 * invoices + 99) // 100] AS p99,
       amounts[invoices] AS max_value
FROM sorted
