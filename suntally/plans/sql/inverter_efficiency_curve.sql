SELECT site_id, dc // 500 * 500 AS band_w, count(*) AS reading_count, sum(power_ac) / sum(dc) AS efficiency,
    avg(temperature) AS mean_temperature
FROM (SELECT *, power_dc_1::INTEGER + power_dc_2 AS dc FROM inverter_readings)
WHERE dc > 0 AND power_ac > 0
GROUP BY ALL
