WITH status AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY slot) AS position
    FROM ${interval_status_backfill}
)
SELECT * FROM ${status_batches}
