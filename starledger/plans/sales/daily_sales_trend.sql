WITH daily AS (
    SELECT country, date, sum(line_total) AS total
    FROM fact_sales
    JOIN dim_billing_location USING (billing_location_key)
    JOIN dim_date USING (date_key)
    GROUP BY ALL
), spans AS (
    SELECT country, min(date) AS first_day, max(date) AS last_day FROM daily GROUP BY ALL
), series AS (
    SELECT s.country, d.date, d.year, coalesce(total, 0)::DECIMAL(28, 4) AS amount
    FROM spans s
    JOIN (SELECT DISTINCT date, year FROM dim_date) d ON d.date BETWEEN first_day AND last_day
    LEFT JOIN daily ON daily.country IS NOT DISTINCT FROM s.country AND daily.date = d.date
)
SELECT country, date, amount,
       (sum(amount) OVER one_week)::DECIMAL(28, 4) AS amount_7d,
       (sum(amount) OVER four_weeks)::DECIMAL(28, 4) AS amount_28d,
       (sum(amount) OVER (PARTITION BY country, year ORDER BY date))::DECIMAL(28, 4) AS amount_ytd
FROM series
WINDOW one_week AS (PARTITION BY country ORDER BY date RANGE INTERVAL 6 DAY PRECEDING),
       four_weeks AS (PARTITION BY country ORDER BY date RANGE INTERVAL 27 DAY PRECEDING)
