WITH yearly AS (
    SELECT customer_key, year, coalesce(sum(line_total), 0) AS spend
    FROM fact_sales JOIN dim_date USING (date_key)
    WHERE customer_key IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT year, spend, earlier, min(year) OVER (PARTITION BY customer_key) AS first_year
    FROM yearly
    FULL JOIN (SELECT customer_key, year + 1 AS year, spend AS earlier FROM yearly)
        USING (customer_key, year)
)
SELECT year,
       CASE
           WHEN year = first_year THEN 'new'
           WHEN earlier IS NULL THEN 'returned'
           WHEN spend IS NULL THEN 'lapsed'
           WHEN spend > earlier THEN 'grown'
           WHEN spend < earlier THEN 'shrunk'
           ELSE 'flat'
       END AS movement,
       count(*) AS customers,
       coalesce(sum(earlier), 0)::DECIMAL(28, 4) AS previous_amount,
       coalesce(sum(spend), 0)::DECIMAL(28, 4) AS amount
FROM compared
WHERE year <= (SELECT max(year) FROM yearly)
GROUP BY ALL
