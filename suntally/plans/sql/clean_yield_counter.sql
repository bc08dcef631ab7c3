WITH RECURSIVE series AS MATERIALIZED (
    SELECT site_id, sample, yield_total, row_number() OVER (PARTITION BY site_id ORDER BY sample) AS position
    FROM inverter_readings
    WHERE yield_total IS NOT NULL
), walk AS (
    SELECT *, 'accepted' AS verdict, yield_total::DECIMAL(18,1) AS clean_total,
        sample AS anchor_at, yield_total AS anchor, 0 AS failures
    FROM series
    WHERE position = 1
    UNION ALL
    SELECT s.*,
        CASE WHEN s.yield_total - anchor
                  BETWEEN 0 AND 0.1 + 0.01 * ((epoch_us(s.sample) - epoch_us(anchor_at)) // 1000000) THEN 'accepted'
             WHEN failures = 2 THEN 'restart'
             ELSE 'rejected' END AS outcome,
        clean_total + if(outcome = 'accepted', s.yield_total - anchor, 0),
        if(outcome = 'rejected', anchor_at, s.sample),
        if(outcome = 'rejected', anchor, s.yield_total),
        if(outcome = 'rejected', failures + 1, 0)
    FROM walk
    JOIN series s ON s.site_id = walk.site_id AND s.position = walk.position + 1
)
SELECT site_id, sample, yield_total, clean_total, verdict FROM walk
