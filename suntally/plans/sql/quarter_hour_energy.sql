WITH totals AS (
    SELECT site_id, sample, (1000 * (kwh_in_1 + kwh_in_2))::HUGEINT AS imported,
        (1000 * (kwh_out_1 + kwh_out_2))::HUGEINT AS exported
    FROM meter_readings
    WHERE imported IS NOT NULL AND exported IS NOT NULL
), candidates AS (
    SELECT DISTINCT site_id, time_bucket(INTERVAL 15 MINUTE, sample) + to_minutes(15 * unnest(range(9))) AS mark
    FROM totals
), marks AS (
    SELECT c.site_id, mark, epoch_us(mark) - epoch_us(a.sample) AS elapsed,
        greatest(epoch_us(b.sample) - epoch_us(a.sample), 1) AS apart,
        a.imported + (b.imported - a.imported) * elapsed // apart AS imported,
        a.exported + (b.exported - a.exported) * elapsed // apart AS exported
    FROM candidates c
    ASOF JOIN totals a ON a.site_id = c.site_id AND mark >= a.sample
    ASOF JOIN totals b ON b.site_id = c.site_id AND mark <= b.sample
    WHERE b.sample <= a.sample + INTERVAL 2 HOUR AND b.imported >= a.imported AND b.exported >= a.exported
)
SELECT a.site_id, a.mark AS quarter_start, (b.imported - a.imported)::BIGINT AS import_wh,
    (b.exported - a.exported)::BIGINT AS export_wh
FROM marks a
JOIN marks b ON b.site_id = a.site_id AND b.mark = a.mark + INTERVAL 15 MINUTE
