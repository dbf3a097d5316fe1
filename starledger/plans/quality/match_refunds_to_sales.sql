WITH dated AS (
    SELECT * FROM fact_sales LEFT JOIN dim_date USING (date_key)
), refunds AS (
    SELECT row_number() OVER () AS refund, * FROM dated WHERE quantity < 0
)
SELECT r.invoice_id, r.customer_key, r.track_key, r.quantity, r.line_total, r.date AS refund_date,
       s.invoice_id AS sale_invoice_id, s.date AS sale_date, (r.date - s.date)::INT AS days_after
FROM refunds r
LEFT JOIN (SELECT * FROM dated WHERE quantity > 0) s
    ON s.customer_key = r.customer_key AND s.track_key = r.track_key AND s.date <= r.date
QUALIFY row_number() OVER (
    PARTITION BY refund ORDER BY s.date DESC, s.invoice_id DESC NULLS LAST
) = 1
