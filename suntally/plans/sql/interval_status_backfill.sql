WITH since AS (SELECT TIMESTAMP '0001-01-01 00:00:00')
SELECT * EXCLUDE (grid_sample)
FROM ${status_rows}
QUALIFY row_number() OVER (PARTITION BY site_id, slot ORDER BY grid_sample, meter_sample) = 1
