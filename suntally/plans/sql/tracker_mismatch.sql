WITH days AS (
    SELECT site_id, sample::DATE AS day, sum(power_dc_1) AS one, sum(power_dc_2) AS two
    FROM inverter_readings
    WHERE power_dc_1 >= 0 AND power_dc_2 >= 0
    GROUP BY ALL
    HAVING one + two > 0
)
SELECT d.site_id, d.day, d.one / (d.one + d.two) AS share_1, sum(p.one) / sum(p.one + p.two) AS usual_share_1,
    count(p.day)::INTEGER AS history_days,
    CASE WHEN history_days < 5 THEN NULL
         WHEN 2 * d.one * sum(p.one + p.two) < sum(p.one) * (d.one + d.two) THEN 1
         WHEN 2 * d.two * sum(p.one + p.two) < sum(p.two) * (d.one + d.two) THEN 2 END AS weak_tracker
FROM days d
LEFT JOIN days p ON p.site_id = d.site_id AND p.day BETWEEN d.day - 60 AND d.day - 1
GROUP BY d.site_id, d.day, d.one, d.two
