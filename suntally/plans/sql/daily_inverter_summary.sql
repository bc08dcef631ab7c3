SELECT site_id, sample::DATE AS day,
    (max(yield_total) - min(yield_total))::DECIMAL(18,1) AS generation,
    max(yield_today)::DECIMAL(18,1) AS raw_generation,
    max(power_ac)::INTEGER AS peak_w,
    first(sample ORDER BY power_ac DESC, sample) FILTER (power_ac IS NOT NULL) AS peak_at,
    min(sample) AS first_sample, max(sample) AS last_sample, count(*) AS reading_count
FROM inverter_readings
GROUP BY ALL
