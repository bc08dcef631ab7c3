WITH hours AS (
    SELECT site_id, date_trunc('hour', sample) AS starts, count(*) AS readings,
        avg(power_in) AS mean_in, avg(power_out) AS mean_out, max(power_in) AS peak
    FROM meter_readings
    WHERE power_in IS NOT NULL AND power_out IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, if(isodow(starts) >= 6, 'weekend', 'weekday') AS day_type, hour(starts)::INTEGER AS hour_of_day,
    count(*)::INTEGER AS day_count, sum(readings)::BIGINT AS reading_count, 1000 * avg(mean_in) AS import_w,
    1000 * avg(mean_out) AS export_w, (1000 * max(peak))::INTEGER AS peak_import_w
FROM hours
GROUP BY ALL
