WITH solar AS (
    SELECT site_id, strftime(day, '%Y-%m') AS period, sum(generation) AS repaired, sum(raw_generation) AS reported,
        count(*) FILTER (raw_generation > generation + 0.5) AS stale
    FROM ${daily_inverter_summary}
    GROUP BY ALL
), inside AS (
    SELECT site_id, strftime(sample, '%Y-%m') AS period,
        max(kwh_in_1) - min(kwh_in_1) + max(kwh_in_2) - min(kwh_in_2) AS kwh
    FROM meter_readings
    GROUP BY ALL
), chained AS (
    SELECT site_id, strftime(day, '%Y-%m') AS period, sum(import_kwh) AS kwh FROM ${daily_balance} GROUP BY ALL
)
SELECT site_id, period, yield_kwh AS counter_yield, repaired::DECIMAL(18,1) AS repaired_yield,
    reported::DECIMAL(18,1) AS raw_yield, coalesce(stale, 0)::INTEGER AS stale_days,
    inside.kwh::DECIMAL(18,3) AS import_within, chained.kwh::DECIMAL(18,3) AS import_chained
FROM solar
JOIN ${period_yield} USING (site_id, period)
FULL JOIN inside USING (site_id, period)
LEFT JOIN chained USING (site_id, period)
