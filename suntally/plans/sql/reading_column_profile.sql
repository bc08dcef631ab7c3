WITH cells AS (
    SELECT 'meter' AS feed, *
    FROM meter_readings UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (site_id, sample))))
    UNION ALL
    SELECT 'inverter', *
    FROM inverter_readings UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (site_id, sample))))
)
SELECT feed, strftime(sample, '%Y-%m') AS period, column_name, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count, count(*) FILTER (value = 0) AS zero_count,
    count(DISTINCT site_id) FILTER (value IS NOT NULL) AS site_count,
    min(value)::DECIMAL(9,3) AS min_value, max(value)::DECIMAL(9,3) AS max_value
FROM cells
GROUP BY ALL
