WITH pooled AS (
    SELECT coalesce(grid_area, 'unknown') AS grid_area, strftime(sample, '%Y-%m') AS period,
        count(*) AS n, list(volts ORDER BY volts) AS ranked
    FROM ${phase_voltages}
    LEFT JOIN sites USING (site_id)
    GROUP BY ALL
)
SELECT grid_area, period, n AS value_count, ranked[1] AS min_voltage, ranked[n] AS max_voltage,
    ranked[(n + 99) // 100] AS p01, ranked[(5 * n + 99) // 100] AS p05, ranked[(50 * n + 99) // 100] AS p50,
    ranked[(95 * n + 99) // 100] AS p95, ranked[(99 * n + 99) // 100] AS p99
FROM pooled
