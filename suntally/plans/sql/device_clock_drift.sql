WITH offsets AS (
    SELECT site_id, epoch(date_trunc('second', received_at))::HUGEINT AS x, epoch(device_time)::HUGEINT - x AS y
    FROM ${frame_series}
)
SELECT site_id, count(*) AS frame_count, min(y)::BIGINT AS min_offset_s, max(y)::BIGINT AS max_offset_s,
    median(y::DOUBLE) AS median_offset_s,
    86400 * (count(*) * sum(x * y) - sum(x) * sum(y)) / nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0)
        AS drift_s_per_day
FROM offsets
GROUP BY site_id
