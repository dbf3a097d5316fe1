SELECT rtrim(lower(t.artist_name), ' ') AS folded_name,
       min(t.artist_name) AS artist_name,
       count(DISTINCT t.artist_name) AS spellings,
       sum(quantity)::BIGINT AS units,
       sum(line_total)::DECIMAL(14, 2) AS amount
FROM fact_sales JOIN dim_track t USING (track_key)
GROUP BY folded_name
