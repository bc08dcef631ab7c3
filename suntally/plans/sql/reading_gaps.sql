WITH intervals AS (
    SELECT site_id, feed, sample AS gap_start,
        lead(sample) OVER (PARTITION BY site_id, feed ORDER BY sample) AS gap_end,
        epoch_us(gap_end) - epoch_us(gap_start) AS micros
    FROM ${both_feeds}
), judged AS (
    SELECT *, quantile_disc(micros, 0.5) OVER (PARTITION BY site_id, feed, gap_start::DATE) AS usual
    FROM intervals
    WHERE gap_end IS NOT NULL AND (feed = 'meter' OR gap_end::DATE <> gap_start::DATE + 1)
)
SELECT site_id, feed, gap_start, gap_end, micros // 1000000 AS gap_seconds, usual // 1000000 AS usual_seconds
FROM judged
WHERE micros > 300000000 AND (micros > 3 * usual OR micros > 86400000000)
