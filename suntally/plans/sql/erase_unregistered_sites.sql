WITH held AS (
    SELECT 'meter_readings' AS table_name, site_id FROM meter_readings
    UNION ALL SELECT 'inverter_readings', site_id FROM inverter_readings
    UNION ALL SELECT 'inverter_frames', site_id FROM inverter_frames
    UNION ALL SELECT 'meter_lines', site_id FROM meter_lines
    UNION ALL SELECT 'meter_arrivals', site_id FROM meter_arrivals
    UNION ALL SELECT 'inverter_dumps', site_id FROM inverter_dumps
    UNION ALL SELECT 'site_locations', site_id FROM site_locations
), counted AS (
    SELECT table_name, site_id, site_id IN (SELECT site_id FROM sites) AS registered, count(*) AS rows_before
    FROM held
    GROUP BY table_name, site_id
)
SELECT *, IF(registered, rows_before, 0) AS rows_after FROM counted
