-- The twelve dashboard figures of each site at its time in the table "moments".
WITH metered AS (
    SELECT site_id, as_of,
        (max(kwh_in_1) - min(kwh_in_1))::DECIMAL(18,3) AS daily_in1,
        (max(kwh_in_2) - min(kwh_in_2))::DECIMAL(18,3) AS daily_in2,
        (max(kwh_out_1) - min(kwh_out_1))::DECIMAL(18,3) AS daily_out1,
        (max(kwh_out_2) - min(kwh_out_2))::DECIMAL(18,3) AS daily_out2,
        max(kwh_in_1)::DECIMAL(18,3) AS total_in1,
        max(kwh_in_2)::DECIMAL(18,3) AS total_in2,
        max(kwh_out_1)::DECIMAL(18,3) AS total_out1,
        max(kwh_out_2)::DECIMAL(18,3) AS total_out2
    FROM meter_readings
    JOIN moments USING (site_id)
    WHERE sample <= as_of AND sample::DATE = as_of::DATE
    GROUP BY ALL
), solar AS (
    SELECT site_id, max(yield_today) FILTER (sample::DATE = as_of::DATE) AS today, max(yield_total) AS lifetime
    FROM inverter_readings
    JOIN moments USING (site_id)
    WHERE sample <= as_of AND sample > as_of - INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT site_id, as_of, daily_in1, daily_in2, daily_out1, daily_out2,
    coalesce(today, 0)::DECIMAL(18,3) AS daily_generation,
    (daily_in1 + daily_in2 + daily_generation - daily_out1 - daily_out2)::DECIMAL(18,3) AS daily_consumption,
    total_in1, total_in2, total_out1, total_out2, lifetime::DECIMAL(18,3) AS total_generation,
    (total_in1 + total_in2 + total_generation - total_out1 - total_out2)::DECIMAL(18,3) AS total_consumption
FROM metered
LEFT JOIN solar USING (site_id)
