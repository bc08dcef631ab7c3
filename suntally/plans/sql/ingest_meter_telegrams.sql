SELECT *
FROM ${stream_meter_ingest}
ANTI JOIN meter_readings USING (site_id, sample)
