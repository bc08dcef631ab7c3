-- The days that consumption_forecast covers, with what happened on them and on the day before.
WITH days AS ${usable_days}
SELECT today.site_id, today.day, today.consumption::DECIMAL(18,3) AS actual_kwh,
    yesterday.consumption::DECIMAL(18,3) AS previous_kwh
FROM days today
JOIN days yesterday ON yesterday.site_id = today.site_id AND yesterday.day = today.day - 1
WHERE today.day BETWEEN DATE '2022-08-01' AND DATE '2022-10-31'
