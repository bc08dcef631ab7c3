WITH status AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY grid_sample, meter_sample) AS position
    FROM ${interval_status}
)
SELECT site_id, batch_no, record_count,
    'data=' || replace(replace(replace(payload, ',', '%2C'), ';', '%3B'), ':', '%3A') AS body
FROM ${status_batches}
