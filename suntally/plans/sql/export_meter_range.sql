SELECT *
FROM meter_readings
WHERE sample BETWEEN TIMESTAMP '2022-10-01 00:00:00' AND TIMESTAMP '2022-11-01 00:00:00'
