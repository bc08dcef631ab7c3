SELECT * FROM meter_readings
UNION ALL BY NAME
SELECT * FROM ${first_arrivals} ANTI JOIN meter_readings USING (site_id, sample)
