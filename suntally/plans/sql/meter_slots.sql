SELECT site_id, sample, date_trunc('minute', sample) AS slot,
    sample = min(sample) OVER (PARTITION BY site_id, slot) AS is_first,
    kwh_in_1, kwh_in_2, kwh_out_1, kwh_out_2, power_in, power_out
FROM meter_readings
WHERE minute(sample) % 5 = 0
