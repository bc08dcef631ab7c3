WITH RECURSIVE points AS MATERIALIZED (
    SELECT site_id, power_dc_1::DOUBLE + power_dc_2 AS x, power_ac::DOUBLE AS y
    FROM inverter_readings
    WHERE x > 0 AND y > 0
), lines AS (
    SELECT site_id, regr_slope(y, x) AS gain, regr_intercept(y, x) AS offset_w, 0 AS pass
    FROM points
    GROUP BY site_id
    HAVING count(*) >= 20 AND count(DISTINCT x) > 1
    UNION ALL
    SELECT site_id, sum(w * (x - mx) * (y - my)) / sum(w * (x - mx) ** 2) AS slope, avg(my) - slope * avg(mx), pass + 1
    FROM (
        SELECT *, 25 / greatest(25, abs(y - offset_w - gain * x)) AS w,
            sum(w * x) OVER site / sum(w) OVER site AS mx, sum(w * y) OVER site / sum(w) OVER site AS my
        FROM lines
        JOIN points USING (site_id)
        WHERE pass < 10
        WINDOW site AS (PARTITION BY site_id)
    )
    GROUP BY site_id, pass
)
SELECT site_id, count(*) AS reading_count, gain, offset_w, avg(abs(y - offset_w - gain * x)) AS mean_abs_error_w
FROM lines
JOIN points USING (site_id)
WHERE pass = 10
GROUP BY site_id, gain, offset_w
