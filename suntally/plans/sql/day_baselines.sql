SELECT *, (kwh_in_1 + kwh_in_2)::DECIMAL(10,3) AS kwh_in, (kwh_out_1 + kwh_out_2)::DECIMAL(10,3) AS kwh_out
FROM (
    SELECT site_id, sample::DATE + 1 AS day, max(kwh_in_1) AS kwh_in_1, max(kwh_in_2) AS kwh_in_2,
        max(kwh_out_1) AS kwh_out_1, max(kwh_out_2) AS kwh_out_2
    FROM meter_readings
    GROUP BY ALL
)
