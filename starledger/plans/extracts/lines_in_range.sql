SELECT f.*, date, year
FROM fact_sales f JOIN dim_date USING (date_key)
WHERE date BETWEEN DATE '2009-01-01' AND DATE '2010-12-31'
