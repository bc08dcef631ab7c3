WITH counters AS (
    SELECT site_id, sample, counter, value FROM ${counter_values} WHERE counter <> 'yield_total'
), kept AS (
    SELECT site_id, sample FROM meter_readings WHERE sample >= TIMESTAMP '2022-10-01 00:00:00'
    UNION SELECT site_id, min(sample) FROM meter_readings GROUP BY site_id, date_trunc('hour', sample)
    UNION SELECT site_id, max(sample) FROM meter_readings GROUP BY site_id, sample::DATE
    UNION SELECT site_id, first(sample ORDER BY value, sample) FROM counters GROUP BY site_id, counter, sample::DATE
    UNION SELECT site_id, first(sample ORDER BY -value, sample) FROM counters GROUP BY site_id, counter, sample::DATE
)
SELECT * FROM meter_readings SEMI JOIN kept USING (site_id, sample)
