WITH peaks AS (
    SELECT * FROM meter_readings
    WHERE power_in > 0
    QUALIFY row_number() OVER (PARTITION BY site_id, sample::DATE ORDER BY power_in DESC, sample) = 1
)
SELECT site_id, strftime(sample, '%Y-%m') AS period,
    row_number() OVER (PARTITION BY site_id, period ORDER BY power_in DESC, sample)::INTEGER AS peak_rank,
    sample AS peak_at, (1000 * power_in)::INTEGER AS peak_w
FROM peaks
QUALIFY peak_rank <= 3
