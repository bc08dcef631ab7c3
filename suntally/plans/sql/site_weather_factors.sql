WITH RECURSIVE days AS MATERIALIZED (
    SELECT * FROM ${specific_yields} WHERE grid_area IS NOT NULL
), fitted AS (
    SELECT site_id, grid_area, count(*)::INTEGER AS usable_days, 1::DOUBLE AS site_factor, 0 AS pass
    FROM days
    GROUP BY site_id, grid_area
    UNION ALL
    SELECT site_id, grid_area, usable_days, sum(specific_yield) / sum(weather), pass + 1
    FROM (
        SELECT *, sum(specific_yield) OVER area_day / sum(site_factor) OVER area_day AS weather
        FROM fitted
        JOIN days USING (site_id, grid_area)
        WHERE pass < 10
        WINDOW area_day AS (PARTITION BY grid_area, day)
    )
    GROUP BY site_id, grid_area, usable_days, pass
)
SELECT * EXCLUDE (pass) FROM fitted WHERE pass = 10
