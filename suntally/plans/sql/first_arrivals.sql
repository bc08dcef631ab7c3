-- The first row delivered for each site and time.
SELECT * EXCLUDE (arrival_id, arrived_at)
FROM meter_arrivals
WHERE sample IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, sample ORDER BY arrival_id) = 1
