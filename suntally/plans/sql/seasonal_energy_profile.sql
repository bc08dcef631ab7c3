SELECT site_id, cycle, position::INTEGER AS position, count(*)::INTEGER AS usable_days,
    avg(import_kwh) AS mean_import, avg(export_kwh) AS mean_export, avg(generation) AS mean_generation,
    avg(consumption) AS mean_consumption, (count(*) FILTER (export_kwh > import_kwh))::INTEGER AS surplus_days
FROM (
    SELECT *, unnest(['month', 'weekday']) AS cycle, unnest([month(day), isodow(day)]) AS position
    FROM ${usable_days}
)
GROUP BY ALL
