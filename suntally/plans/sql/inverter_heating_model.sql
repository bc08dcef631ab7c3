SELECT site_id, strftime(sample, '%Y-%m') AS period, count(*) AS reading_count,
    regr_intercept(temperature, power_ac / 1000) AS idle_temperature,
    regr_slope(temperature, power_ac / 1000) AS degrees_per_kw,
    if(count(DISTINCT temperature) > 1, regr_r2(temperature, power_ac / 1000), NULL) AS r_squared
FROM inverter_readings
WHERE power_ac > 0 AND temperature <> 0
GROUP BY ALL
HAVING count(*) >= 20 AND count(DISTINCT power_ac) > 1
