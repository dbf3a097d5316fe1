WITH allowed AS (
    SELECT strftime(day, '%Y%m%d')::BIGINT AS date_key, day::DATE AS date, year(day)::INT AS year
    FROM generate_series(DATE '2000-01-01', DATE '2099-12-31', INTERVAL 1 DAY) AS days (day)
), calendar AS (
    SELECT *, false AS added FROM dim_date
    UNION ALL
    SELECT *, true FROM allowed
    WHERE year IN (SELECT year FROM allowed JOIN fact_sales USING (date_key))
      AND date_key NOT IN (SELECT date_key FROM dim_date)
      AND date NOT IN (SELECT date FROM dim_date)
)
SELECT c.*, count(f.date_key) AS lines
FROM calendar c LEFT JOIN fact_sales f USING (date_key)
GROUP BY ALL
