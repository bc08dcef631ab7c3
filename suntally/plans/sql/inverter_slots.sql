SELECT site_id, time_bucket(INTERVAL 5 MINUTE, sample + INTERVAL 150 SECOND) AS slot, sample,
    count(*) OVER (PARTITION BY site_id, slot) AS reading_count, power_ac, temperature, yield_total, yield_today
FROM ${repair_daily_yield}
QUALIFY sample = min(sample) OVER (PARTITION BY site_id, slot)
