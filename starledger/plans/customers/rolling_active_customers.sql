WITH visits AS (
    SELECT DISTINCT customer_key, date AS visited
    FROM fact_sales JOIN dim_date USING (date_key)
    WHERE customer_key IS NOT NULL AND quantity > 0
)
SELECT date,
       count(DISTINCT customer_key) FILTER (visited = date) AS buyers_1d,
       count(DISTINCT customer_key) FILTER (visited > date - 7) AS buyers_7d,
       count(DISTINCT customer_key) AS buyers_30d
FROM dim_date LEFT JOIN visits ON visited BETWEEN date - 29 AND date
WHERE date BETWEEN (SELECT min(visited) FROM visits) AND (SELECT max(visited) FROM visits)
GROUP BY date
