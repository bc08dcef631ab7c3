WITH moments AS (SELECT DISTINCT site_id, TIMESTAMP '2022-11-01 13:00:00' AS as_of FROM meter_readings)
SELECT site_id, sensor, nullif(figure, 0) AS value, 'kWh' AS unit,
    if(sensor LIKE 'daily%', 'measurement', 'total_increasing') AS state_class
FROM ${energy_snapshot} UNPIVOT INCLUDE NULLS (figure FOR sensor IN (COLUMNS('^(daily|total)_')))
