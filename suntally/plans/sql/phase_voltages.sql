-- Every voltage above 0, with its phase.
SELECT *
FROM (
    SELECT site_id, sample, unnest([1, 2, 3]) AS phase, unnest([voltage_l1, voltage_l2, voltage_l3]) AS volts
    FROM meter_readings
)
WHERE volts > 0
