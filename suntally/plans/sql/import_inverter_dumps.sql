WITH split AS (
    SELECT line_id, site_id, string_split(regexp_replace(line, '\r$', ''), ',') AS f
    FROM inverter_dumps
), typed AS (
    SELECT line_id, len([field FOR field IN f[2:] IF field <> '']) AS filled,
        site_id, try_cast(f[1] AS TIMESTAMP) AS sample,
        try_cast(f[2] AS DECIMAL(4,1)) AS current_dc_1,
        try_cast(f[3] AS DECIMAL(4,1)) AS current_dc_2,
        try_cast(f[4] AS DECIMAL(4,1)) AS voltage_dc_1,
        try_cast(f[5] AS DECIMAL(4,1)) AS voltage_dc_2,
        try_cast(f[6] AS SMALLINT) AS power_dc_1,
        try_cast(f[7] AS SMALLINT) AS power_dc_2,
        try_cast(f[8] AS DECIMAL(4,1)) AS current_ac_1,
        try_cast(f[9] AS DECIMAL(4,1)) AS current_ac_2,
        try_cast(f[10] AS DECIMAL(4,1)) AS current_ac_3,
        try_cast(f[11] AS DECIMAL(4,1)) AS voltage_ac_1,
        try_cast(f[12] AS DECIMAL(4,1)) AS voltage_ac_2,
        try_cast(f[13] AS DECIMAL(4,1)) AS voltage_ac_3,
        try_cast(f[14] AS SMALLINT) AS power_ac,
        try_cast(f[15] AS DECIMAL(4,1)) AS yield_today,
        try_cast(f[16] AS DECIMAL(6,1)) AS yield_total,
        try_cast(f[17] AS DECIMAL(4,2)) AS net_frequency_1,
        try_cast(f[18] AS DECIMAL(4,2)) AS net_frequency_2,
        try_cast(f[19] AS DECIMAL(4,2)) AS net_frequency_3,
        try_cast(f[20] AS DECIMAL(4,2)) AS temperature
    FROM split
    WHERE len(f) = 20
      AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]{1,6})?')
      AND list_bool_and([regexp_full_match(field, '(-?[0-9]+(\.[0-9]+)?)?') FOR field IN f[2:]])
      AND NOT contains(f[6] || f[7] || f[14], '.')
)
SELECT * EXCLUDE (line_id, filled)
FROM typed
ANTI JOIN (SELECT site_id, sample FROM inverter_readings) USING (site_id, sample)
WHERE year(sample) > 0
  AND list_count([*COLUMNS('_[ad]c|yield|frequency|temperature')]) = filled
QUALIFY row_number() OVER (PARTITION BY site_id, sample ORDER BY line_id) = 1
