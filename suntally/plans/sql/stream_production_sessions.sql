WITH marked AS (
    SELECT *, sample < lag(sample) OVER (PARTITION BY site_id ORDER BY sample) + INTERVAL 90 MINUTE AS continues
    FROM inverter_readings
    WHERE power_ac > 0
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY site_id ORDER BY sample) AS session_no FROM marked
)
SELECT site_id, min(sample) AS session_start, max(sample) AS session_end, count(*) AS reading_count,
    max(power_ac)::INTEGER AS peak_w, (max(yield_total) - min(yield_total))::DECIMAL(18,1) AS generation
FROM numbered
GROUP BY site_id, session_no
