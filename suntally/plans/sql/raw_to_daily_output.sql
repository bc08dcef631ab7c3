WITH all_meter AS (
    SELECT * FROM meter_readings UNION ALL BY NAME SELECT * FROM ${ingest_meter_telegrams}
), all_inverter AS (
    SELECT * FROM inverter_readings UNION ALL BY NAME SELECT * FROM ${ingest_inverter_frames}
)
SELECT * FROM (
    WITH meter_readings AS (FROM all_meter), inverter_readings AS (FROM all_inverter)
    SELECT * FROM ${daily_output_history}
)
