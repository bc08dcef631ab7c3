-- The rows of the table "status" as batches of 30 records, in the order of their "position" within the site.
WITH records AS (
    SELECT site_id, slot, position, [
        strftime(meter_sample, '%Y%m%d'), strftime(slot, '%H:%M'), generated_wh || '.0', power_ac::VARCHAR,
        consumed_wh || '.000', consumed_w || '.000', temperature::VARCHAR, voltage_ac::VARCHAR,
        power_dc_1::VARCHAR, power_dc_2::VARCHAR, current_dc_1::VARCHAR, current_dc_2::VARCHAR,
        voltage_dc_1::VARCHAR, voltage_dc_2::VARCHAR
    ] AS fields
    FROM status
)
SELECT site_id, ((position - 1) // 30)::INTEGER AS batch_no, count(*)::INTEGER AS record_count,
    min(slot) AS first_slot, max(slot) AS last_slot,
    string_agg(array_to_string([coalesce(field, 'None') FOR field IN fields], ','), ';' ORDER BY position) AS payload
FROM records
GROUP BY ALL
