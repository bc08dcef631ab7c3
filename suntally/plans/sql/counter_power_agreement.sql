WITH readings AS (
    SELECT site_id, sample, 1000 * (kwh_in_1 + kwh_in_2 + kwh_out_1 + kwh_out_2) AS wh,
        1000 * (power_in + power_out) AS watts
    FROM meter_readings
    WHERE wh IS NOT NULL AND watts IS NOT NULL
), intervals AS (
    SELECT site_id, sample, epoch(sample - lag(sample) OVER w) AS elapsed, wh - lag(wh) OVER w AS rise,
        (watts + lag(watts) OVER w) / 2 AS mean_watts
    FROM readings
    WINDOW w AS (PARTITION BY site_id ORDER BY sample)
)
SELECT site_id, strftime(sample, '%Y-%m') AS period, sum(elapsed) / 3600 AS hours, sum(rise)::BIGINT AS counted_wh,
    sum(elapsed * mean_watts) / 3600 AS integrated_wh, counted_wh / nullif(integrated_wh, 0) AS ratio
FROM intervals
WHERE elapsed <= 300 AND rise >= 0
GROUP BY site_id, period
