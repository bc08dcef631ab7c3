SELECT feed, sample::DATE AS day, count(*) AS row_count, count(DISTINCT site_id) AS site_count,
    min(sample) AS first_sample, max(sample) AS last_sample, sum(counter)::DECIMAL(28,3) AS counter_sum
FROM (
    SELECT 'meter' AS feed, site_id, sample, kwh_in_1 AS counter FROM meter_readings
    UNION ALL
    SELECT 'inverter', site_id, sample, yield_total FROM inverter_readings
)
GROUP BY ALL
