WITH times AS (
    SELECT site_id, capture_id, line_no, try_strptime('20' || value, '%Y%m%d%H%M%S') AS local_time, unit AS season
    FROM ${meter_observations}
    WHERE code = '1.0.0' AND regexp_full_match(value, '[0-9]{10}[0-5][0-9]') AND unit IN ('S', 'W')
)
SELECT *, local_time - to_hours(if(season = 'S', 2, 1)) AS utc_time,
    count(DISTINCT season) OVER (PARTITION BY site_id, local_time) = 2 AS collides
FROM times
WHERE local_time IS NOT NULL
