WITH names AS (
    SELECT trim(lower(artist_name), ' ') AS name, count(DISTINCT track_key) AS tracks
    FROM dim_track
    GROUP BY name
    HAVING length(name) >= 5
), shortened AS (
    SELECT name, place, left(name, place - 1) || substr(name, place + 1) AS rest
    FROM (SELECT name, unnest(generate_series(1, length(name))) AS place FROM names)
), pairs AS (
    SELECT a.name AS name_a, b.name AS name_b
    FROM shortened a JOIN shortened b USING (place, rest)
    WHERE a.name < b.name
    UNION
    SELECT least(name, rest), greatest(name, rest) FROM shortened
)
SELECT name_a, name_b, a.tracks AS tracks_a, b.tracks AS tracks_b
FROM pairs JOIN names a ON a.name = name_a JOIN names b ON b.name = name_b
