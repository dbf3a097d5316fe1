SELECT track_key, sum(line_total)::DECIMAL(28, 4) AS amount
FROM fact_sales
GROUP BY ALL
ORDER BY amount DESC NULLS LAST, track_key NULLS FIRST
