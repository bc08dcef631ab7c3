-- The usage report at all five grains.
WITH periods AS (
    SELECT day, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain,
        unnest([strftime(day, '%Y-%m-%d'), printf('%d-W%02d', isoyear(day), week(day)), strftime(day, '%Y-%m'),
                year(day) || '-Q' || quarter(day), year(day)::VARCHAR]) AS period
    FROM (SELECT range::DATE AS day FROM range(DATE '2021-01-01', DATE '2022-11-02', INTERVAL 1 DAY))
), metered AS (
    SELECT site_id, grain, period, min(sample) AS period_start, max(sample) AS period_end,
        ((epoch_us(max(sample)) - epoch_us(min(sample))) // 86400000000 + 1)::INTEGER AS day_count,
        (max(kwh_in_1) - min(kwh_in_1) + max(kwh_in_2) - min(kwh_in_2))::DECIMAL(18,3) AS import_kwh,
        (max(kwh_out_1) - min(kwh_out_1) + max(kwh_out_2) - min(kwh_out_2))::DECIMAL(18,3) AS export_kwh
    FROM meter_readings
    JOIN periods ON day = sample::DATE
    GROUP BY ALL
), generated AS (
    SELECT site_id, grain, period, sum(generation)::DECIMAL(18,1) AS generation
    FROM ${daily_inverter_summary}
    JOIN periods USING (day)
    GROUP BY ALL
)
SELECT metered.*, (import_kwh - export_kwh)::DECIMAL(18,3) AS net_usage,
    (net_usage + generation)::DECIMAL(18,3) AS consumption, generation,
    (((generation - export_kwh) * 10000000)::BIGINT // nullif((generation * 1000)::BIGINT, 0) * 0.01)::DECIMAL(18,2)
        AS own_usage,
    (((generation - export_kwh) * 10000000)::BIGINT // nullif((consumption * 1000)::BIGINT, 0) * 0.01)::DECIMAL(18,2)
        AS self_suff,
    generation::DOUBLE / day_count / nullif(capacity_kwp, 0) AS r_prod,
    consumption::DOUBLE / day_count AS r_usage
FROM metered
LEFT JOIN generated USING (site_id, grain, period)
LEFT JOIN sites USING (site_id)
