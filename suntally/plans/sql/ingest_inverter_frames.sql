SELECT *
FROM ${stream_inverter_ingest}
ANTI JOIN inverter_readings USING (site_id, sample)
