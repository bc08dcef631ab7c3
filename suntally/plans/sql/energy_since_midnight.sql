SELECT m.site_id, sample,
    (1000 * (m.kwh_in_1 - b.kwh_in_1))::BIGINT AS wh_in_1,
    (1000 * (m.kwh_in_2 - b.kwh_in_2))::BIGINT AS wh_in_2,
    (1000 * (m.kwh_out_1 - b.kwh_out_1))::BIGINT AS wh_out_1,
    (1000 * (m.kwh_out_2 - b.kwh_out_2))::BIGINT AS wh_out_2,
    wh_in_1 + wh_in_2 - wh_out_1 - wh_out_2 AS net_wh
FROM meter_readings m
JOIN ${day_baselines} b ON b.site_id = m.site_id AND b.day = sample::DATE
