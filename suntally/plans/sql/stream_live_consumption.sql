WITH grid AS (
    SELECT site_id, date_trunc('minute', sample) AS minute_start, sample AS meter_sample,
        (1000 * (coalesce(power_in, 0) - coalesce(power_out, 0)))::BIGINT AS grid_w
    FROM meter_readings
    QUALIFY sample = min(sample) OVER (PARTITION BY site_id, minute_start)
), solar AS (
    SELECT site_id, date_trunc('minute', sample) AS minute_start, sample AS inverter_sample,
        coalesce(power_ac, 0)::BIGINT AS generated_w
    FROM inverter_readings
    QUALIFY sample = min(sample) OVER (PARTITION BY site_id, minute_start)
)
SELECT site_id, minute_start, meter_sample, inverter_sample, generated_w, grid_w, generated_w + grid_w AS consumed_w
FROM grid
JOIN solar USING (site_id, minute_start)
