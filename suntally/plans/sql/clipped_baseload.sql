WITH RECURSIVE remaining AS (
    SELECT site_id, (1000 * power_in)::HUGEINT AS watts, 0 AS pass
    FROM meter_readings
    WHERE hour(sample) BETWEEN 1 AND 4 AND power_in IS NOT NULL
    UNION ALL
    SELECT site_id, watts, pass + 1
    FROM (
        SELECT *, count(*) OVER site AS n, sum(watts) OVER site AS total, sum(watts * watts) OVER site AS squares
        FROM remaining
        WHERE pass < 20
        WINDOW site AS (PARTITION BY site_id)
    )
    WHERE 4 * (n * watts - total) * (n * watts - total) <= 25 * (n * squares - total * total)
), passes AS (
    SELECT site_id, pass, count(*) AS n, avg(watts) AS mean FROM remaining GROUP BY ALL
)
SELECT site_id, max(n) AS reading_count, min(n) AS kept_count, (count(DISTINCT n) - 1)::INTEGER AS rounds,
    arg_max(mean, pass) AS baseload_w
FROM passes
GROUP BY site_id
HAVING reading_count >= 10
