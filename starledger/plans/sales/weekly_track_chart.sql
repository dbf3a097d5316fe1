WITH weekly AS (
    SELECT date_trunc('week', date)::DATE AS week_start, track_key, sum(quantity)::BIGINT AS units
    FROM fact_sales JOIN dim_date USING (date_key)
    WHERE track_key IS NOT NULL
    GROUP BY ALL
    HAVING sum(quantity) > 0
), chart AS (
    SELECT week_start,
           (row_number() OVER (PARTITION BY week_start ORDER BY units DESC, track_key))::INT
               AS position,
           track_key, units
    FROM weekly
    QUALIFY position <= 40
)
SELECT c.*,
       min(past.position) FILTER (past.week_start = c.week_start - 7) AS previous_position,
       count(*)::INT AS weeks_on_chart,
       min(past.position) AS peak_position
FROM chart c JOIN chart past ON past.track_key = c.track_key AND past.week_start <= c.week_start
GROUP BY ALL
