WITH since AS (SELECT TIMESTAMP '2022-11-01 12:00:00'),
meter_so_far AS (FROM meter_readings WHERE sample <= TIMESTAMP '2022-11-01 13:00:00'),
inverter_so_far AS (FROM inverter_readings WHERE sample <= TIMESTAMP '2022-11-01 13:00:00')
SELECT * FROM (
    WITH meter_readings AS (FROM meter_so_far), inverter_readings AS (FROM inverter_so_far)
    SELECT * FROM ${status_rows}
)
