-- The days that generation_forecast covers, with what happened on them and on the day before.
WITH days AS ${specific_yields}
SELECT today.site_id, today.day, today.generation::DECIMAL(18,1) AS actual_kwh,
    yesterday.generation::DECIMAL(18,1) AS previous_kwh
FROM days today
JOIN days yesterday ON yesterday.site_id = today.site_id AND yesterday.day = today.day - 1
WHERE today.day BETWEEN DATE '2022-01-01' AND DATE '2022-10-31'
