-- Each site's energy in kWh on the dates that have meter rows and follow a date that has.
WITH closing AS (
    SELECT site_id, sample::DATE AS day,
        max(kwh_in_1) + max(kwh_in_2) AS kwh_in, max(kwh_out_1) + max(kwh_out_2) AS kwh_out
    FROM meter_readings
    GROUP BY ALL
)
SELECT today.site_id, today.day, today.kwh_in - yesterday.kwh_in AS import_kwh,
    today.kwh_out - yesterday.kwh_out AS export_kwh, generation,
    import_kwh - export_kwh + generation AS consumption, peak_w
FROM closing today
JOIN closing yesterday ON yesterday.site_id = today.site_id AND yesterday.day = today.day - 1
LEFT JOIN ${daily_inverter_summary} solar ON solar.site_id = today.site_id AND solar.day = today.day
