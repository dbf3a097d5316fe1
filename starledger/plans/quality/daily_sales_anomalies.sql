WITH daily AS (
    SELECT date, sum(line_total) AS total
    FROM fact_sales JOIN dim_date USING (date_key)
    GROUP BY ALL
), lookbacks AS (
    SELECT date, date - unnest([7, 14, 21, 28, 35, 42, 49]) AS earlier
    FROM (SELECT DISTINCT date FROM dim_date WHERE date <= (SELECT max(date) FROM daily))
), baselines AS (
    SELECT l.date, list_sort(list(coalesce(total, 0)))[4]::DECIMAL(28, 4) AS baseline
    FROM lookbacks l LEFT JOIN daily ON daily.date = earlier
    GROUP BY l.date
)
SELECT date, coalesce(total, 0)::DECIMAL(28, 4) AS amount, baseline,
       CASE WHEN amount > 3 * baseline THEN 'spike' ELSE 'drop' END AS kind
FROM baselines LEFT JOIN daily USING (date)
WHERE baseline > 0 AND (amount > 3 * baseline OR baseline > 3 * amount)
