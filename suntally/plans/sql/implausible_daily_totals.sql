SELECT site_id, day, import_kwh::DECIMAL(18,3) AS import_kwh, export_kwh::DECIMAL(18,3) AS export_kwh,
    generation::DECIMAL(18,3) AS generation, consumption::DECIMAL(18,3) AS consumption,
    CASE WHEN import_kwh < 0 OR export_kwh < 0 THEN 'meter_fell'
         WHEN import_kwh > 300 OR export_kwh > 300 THEN 'meter_jumped'
         WHEN generation > 300 THEN 'yield_jumped'
         WHEN consumption < 0 THEN 'unexplained_export'
         WHEN consumption > 300 THEN 'excessive_use' END AS cause
FROM ${daily_balance}
WHERE cause IS NOT NULL
