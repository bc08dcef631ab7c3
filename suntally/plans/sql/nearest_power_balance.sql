SELECT m.site_id, m.sample, i.sample AS inverter_sample, power_ac::BIGINT AS generated_w,
    (1000 * (power_in - power_out))::BIGINT AS grid_w, generated_w + grid_w AS consumed_w
FROM meter_readings m
LEFT JOIN inverter_readings i ON i.site_id = m.site_id
    AND i.sample BETWEEN m.sample - INTERVAL 150 SECOND AND m.sample + INTERVAL 150 SECOND
QUALIFY row_number() OVER (
    PARTITION BY m.site_id, m.sample ORDER BY abs(epoch_us(i.sample) - epoch_us(m.sample)), i.sample
) = 1
