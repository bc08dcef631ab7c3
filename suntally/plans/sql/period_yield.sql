SELECT site_id, grain, period, (max(yield_total) - min(yield_total))::DECIMAL(18,1) AS yield_kwh,
    count(DISTINCT sample::DATE)::INTEGER AS reporting_days
FROM (
    SELECT *, unnest(['month', 'year']) AS grain, unnest([strftime(sample, '%Y-%m'), strftime(sample, '%Y')]) AS period
    FROM inverter_readings
)
GROUP BY ALL
