WITH merged AS ${append_new_meter_readings}
SELECT site_id, slot, meter_sample, inverter_sample, generated_wh, consumed_wh, consumed_w, power_ac
FROM (WITH meter_readings AS (FROM merged) SELECT * FROM ${interval_status_backfill})
