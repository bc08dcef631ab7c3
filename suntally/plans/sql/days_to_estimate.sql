-- The rows for which missing_generation_estimate gives an estimate.
WITH held_out AS (
    SELECT site_id, day, 'held_out' AS kind, generation AS actual_kwh
    FROM ${specific_yields}
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY day) % 10 = 0
), silent AS (
    SELECT site_id, sample::DATE AS day FROM meter_readings
    EXCEPT
    SELECT site_id, sample::DATE FROM inverter_readings WHERE yield_total IS NOT NULL
)
SELECT * FROM held_out
UNION ALL
SELECT site_id, day, 'missing', NULL FROM silent SEMI JOIN held_out USING (site_id)
