WITH site_means AS (
    SELECT site_id, time_bucket(INTERVAL 5 MINUTE, sample) AS slot, count(*) AS readings,
        avg(power_in) AS mean_in, avg(power_out) AS mean_out
    FROM ${first_arrivals}
    WHERE power_in IS NOT NULL AND power_out IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(grid_area, 'unknown') AS grid_area, slot, count(*) AS site_count,
    sum(readings)::BIGINT AS reading_count, sum(mean_in) AS import_kw, sum(mean_out) AS export_kw
FROM site_means
LEFT JOIN sites USING (site_id)
GROUP BY ALL
