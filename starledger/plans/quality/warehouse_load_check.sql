WITH cells AS (
    SELECT 'fact_sales' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_sales)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_customer', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customer)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_track', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_track)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_date', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_date)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_billing_location', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_billing_location)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       CASE WHEN column_name IN ('first_name', 'last_name', 'country', 'genre_name', 'artist_name')
           THEN max(length(cell))::INT
       END AS max_length
FROM cells
GROUP BY table_name, column_name
