WITH marked AS (
    SELECT grid_area, site_id, sample, greatest(voltage_l1, voltage_l2, voltage_l3) AS volts,
        sample <= lag(sample) OVER (PARTITION BY grid_area ORDER BY sample) + INTERVAL 10 MINUTE AS continues
    FROM meter_readings
    JOIN sites USING (site_id)
    WHERE grid_area IS NOT NULL AND volts > 253
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY grid_area ORDER BY sample) AS incident FROM marked
)
SELECT grid_area, min(sample) AS started_at, max(sample) AS ended_at, count(DISTINCT site_id) AS site_count,
    count(*) AS reading_count, max(volts) AS max_voltage, first(site_id ORDER BY volts DESC, site_id) AS worst_site_id
FROM numbered
GROUP BY grid_area, incident
HAVING site_count >= 2
