-- Site and time of every reading.
SELECT site_id, 'meter' AS feed, sample FROM meter_readings
UNION ALL
SELECT site_id, 'inverter', sample FROM inverter_readings
