SELECT f.*, date, year
FROM fact_sales f JOIN dim_date USING (date_key)
WHERE year = 2010
