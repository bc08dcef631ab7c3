-- Every non-null value of the five lifetime counters.
SELECT site_id, sample, counter, value
FROM meter_readings UNPIVOT (value FOR counter IN (kwh_in_1, kwh_in_2, kwh_out_1, kwh_out_2))
UNION ALL
SELECT site_id, sample, 'yield_total', yield_total FROM inverter_readings WHERE yield_total IS NOT NULL
