SELECT frame_id, site_id, received_at AS sample, status,
    voltage_dc_1::DECIMAL(5,1) AS voltage_dc_1,
    voltage_dc_2::DECIMAL(5,1) AS voltage_dc_2,
    voltage_dc_3::DECIMAL(5,1) AS voltage_dc_3,
    voltage_dc_4::DECIMAL(5,1) AS voltage_dc_4,
    current_dc_1::DECIMAL(5,1) AS current_dc_1,
    current_dc_2::DECIMAL(5,1) AS current_dc_2,
    current_dc_3::DECIMAL(5,1) AS current_dc_3,
    current_dc_4::DECIMAL(5,1) AS current_dc_4,
    if(voltage_dc_1 < 6553, voltage_dc_1 * current_dc_1, NULL)::DECIMAL(10,2) AS power_dc_1,
    if(voltage_dc_2 < 6553, voltage_dc_2 * current_dc_2, NULL)::DECIMAL(10,2) AS power_dc_2,
    if(voltage_dc_3 < 6553, voltage_dc_3 * current_dc_3, NULL)::DECIMAL(10,2) AS power_dc_3,
    if(voltage_dc_4 < 6553, voltage_dc_4 * current_dc_4, NULL)::DECIMAL(10,2) AS power_dc_4,
    voltage_ac_1::DECIMAL(5,1) AS voltage_ac_1,
    voltage_ac_2::DECIMAL(5,1) AS voltage_ac_2,
    voltage_ac_3::DECIMAL(5,1) AS voltage_ac_3,
    current_ac_1::DECIMAL(5,1) AS current_ac_1,
    current_ac_2::DECIMAL(5,1) AS current_ac_2,
    current_ac_3::DECIMAL(5,1) AS current_ac_3,
    frequency_ac_1::DECIMAL(5,2) AS frequency_ac_1,
    frequency_ac_2::DECIMAL(5,2) AS frequency_ac_2,
    frequency_ac_3::DECIMAL(5,2) AS frequency_ac_3,
    power_ac::INTEGER AS power_ac,
    temperature::DECIMAL(5,1) AS temperature,
    yield_today::DECIMAL(5,1) AS yield_today,
    yield_total::DECIMAL(8,1) AS yield_total,
    working_hours::INTEGER AS working_hours
FROM ${judged_frames}
WHERE verdict IN ('ok', 'overflow')
