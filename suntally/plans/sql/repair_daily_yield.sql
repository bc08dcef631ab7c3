SELECT site_id, sample, current_dc_1, current_dc_2, voltage_dc_1, voltage_dc_2, power_dc_1, power_dc_2,
    current_ac_1, current_ac_2, current_ac_3, voltage_ac_1, voltage_ac_2, voltage_ac_3, power_ac,
    (yield_total - min(yield_total) OVER (PARTITION BY site_id, sample::DATE))::DECIMAL(7,1) AS yield_today,
    stored.yield_today AS yield_today_broken,
    yield_total, net_frequency_1, net_frequency_2, net_frequency_3, temperature
FROM inverter_readings stored
