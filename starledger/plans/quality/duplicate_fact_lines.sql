SELECT *, (line_total * (copies - 1))::DECIMAL(28, 4) AS excess_amount
FROM (SELECT *, count(*) AS copies FROM fact_sales GROUP BY ALL)
WHERE copies > 1
