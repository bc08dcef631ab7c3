SELECT site_id, received_at AS sample,
    current_dc_1::DECIMAL(4,1) AS current_dc_1,
    current_dc_2::DECIMAL(4,1) AS current_dc_2,
    voltage_dc_1::DECIMAL(4,1) AS voltage_dc_1,
    voltage_dc_2::DECIMAL(4,1) AS voltage_dc_2,
    round(voltage_dc_1 * current_dc_1)::SMALLINT AS power_dc_1,
    round(voltage_dc_2 * current_dc_2)::SMALLINT AS power_dc_2,
    current_ac_1::DECIMAL(4,1) AS current_ac_1,
    current_ac_2::DECIMAL(4,1) AS current_ac_2,
    current_ac_3::DECIMAL(4,1) AS current_ac_3,
    voltage_ac_1::DECIMAL(4,1) AS voltage_ac_1,
    voltage_ac_2::DECIMAL(4,1) AS voltage_ac_2,
    voltage_ac_3::DECIMAL(4,1) AS voltage_ac_3,
    power_ac::SMALLINT AS power_ac,
    yield_today::DECIMAL(4,1) AS yield_today,
    yield_total::DECIMAL(6,1) AS yield_total,
    frequency_ac_1::DECIMAL(4,2) AS net_frequency_1,
    frequency_ac_2::DECIMAL(4,2) AS net_frequency_2,
    frequency_ac_3::DECIMAL(4,2) AS net_frequency_3,
    temperature::DECIMAL(4,2) AS temperature
FROM ${judged_frames}
WHERE verdict = 'ok'
QUALIFY row_number() OVER (PARTITION BY site_id, received_at ORDER BY frame_id) = 1
