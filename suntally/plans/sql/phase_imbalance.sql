WITH nets AS (
    SELECT site_id, strftime(sample, '%Y-%m') AS period, power_in_l1 - power_out_l1 AS a,
        power_in_l2 - power_out_l2 AS b, power_in_l3 - power_out_l3 AS c,
        (1000 * (greatest(a, b, c) - least(a, b, c)))::INTEGER AS spread
    FROM meter_readings
    WHERE a + b + c IS NOT NULL
)
SELECT site_id, period, count(*) AS reading_count, avg(spread) AS mean_spread_w, max(spread) AS max_spread_w,
    list(spread ORDER BY spread)[(95 * count(*) + 99) // 100] AS p95_spread_w,
    CASE greatest(sum(a), sum(b), sum(c)) WHEN sum(a) THEN 1 WHEN sum(b) THEN 2 ELSE 3 END AS heaviest_phase
FROM nets
GROUP BY site_id, period
