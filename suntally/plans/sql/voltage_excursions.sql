WITH marked AS (
    SELECT *, CASE WHEN volts > 253 THEN 'over' WHEN volts < 207 THEN 'under' END AS kind,
        lag(kind) OVER w = kind AND sample <= lag(sample) OVER w + INTERVAL 15 MINUTE AS continues
    FROM ${phase_voltages}
    WINDOW w AS (PARTITION BY site_id, phase ORDER BY sample)
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY site_id, phase ORDER BY sample) AS spell
    FROM marked
    WHERE kind IS NOT NULL
)
SELECT site_id, phase, min(sample) AS started_at, max(sample) AS ended_at, kind, count(*) AS reading_count,
    if(kind = 'over', max(volts), min(volts)) AS extreme_voltage
FROM numbered
GROUP BY site_id, phase, spell, kind
