-- The status from the time in the table "since" on, with a row for every grid row and every stand-in.
WITH solar AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, sample + INTERVAL 150 SECOND) AS slot
    FROM ${repair_daily_yield}
    WHERE sample >= (FROM since)
    QUALIFY sample = min(sample) OVER (PARTITION BY site_id, slot)
), aligned AS (
    SELECT grid.site_id, grid.slot, grid.sample AS grid_sample,
        coalesce(stand_in.sample, grid.sample) AS meter_sample, solar.sample AS inverter_sample,
        solar.* EXCLUDE (site_id, slot, sample)
    FROM ${meter_slots} grid
    LEFT JOIN solar ON solar.site_id = grid.site_id AND solar.slot = grid.slot
    LEFT JOIN meter_readings stand_in ON stand_in.site_id = grid.site_id
        AND date_trunc('minute', stand_in.sample) = date_trunc('minute', solar.sample)
    WHERE grid.sample >= (FROM since)
)
SELECT a.site_id, slot, grid_sample, meter_sample, inverter_sample,
    (1000 * coalesce(yield_today, if(d.last_sample < meter_sample, d.generation, 0)))::BIGINT AS generated_wh,
    generated_wh + net_wh AS consumed_wh,
    (coalesce(power_ac, 0) + 1000 * (coalesce(power_in, 0) - coalesce(power_out, 0)))::BIGINT AS consumed_w,
    power_ac, temperature, ((voltage_ac_1 + voltage_ac_2 + voltage_ac_3) / 3)::DECIMAL(5,2) AS voltage_ac,
    power_dc_1, power_dc_2, current_dc_1, current_dc_2, voltage_dc_1, voltage_dc_2
FROM aligned a
JOIN meter_readings m ON m.site_id = a.site_id AND m.sample = meter_sample
JOIN ${energy_since_midnight} e ON e.site_id = a.site_id AND e.sample = meter_sample
LEFT JOIN ${daily_inverter_summary} d ON d.site_id = a.site_id AND d.day = meter_sample::DATE
