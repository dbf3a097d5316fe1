SELECT d.date_key, date, year, count(f.date_key) AS lines
FROM dim_date d LEFT JOIN fact_sales f USING (date_key)
GROUP BY ALL
