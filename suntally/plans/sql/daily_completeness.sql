WITH calendar AS (
    SELECT site_id, unnest(generate_series(min(sample)::DATE, max(sample)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM ${both_feeds}
    GROUP BY site_id
), counted AS (
    SELECT c.site_id, day, count(*) FILTER (feed = 'meter') AS meter_rows,
        count(*) FILTER (feed = 'inverter') AS inverter_rows,
        (count(DISTINCT date_trunc('minute', sample)) FILTER (feed = 'meter' AND minute(sample) % 5 = 0))::INTEGER
            AS grid_slots
    FROM calendar c
    LEFT JOIN ${both_feeds} r ON r.site_id = c.site_id AND sample::DATE = day
    GROUP BY ALL
)
SELECT *,
    CASE WHEN meter_rows + inverter_rows = 0 THEN 'offline'
         WHEN meter_rows = 0 THEN 'no_meter'
         WHEN lag(meter_rows, 1, 0) OVER (PARTITION BY site_id ORDER BY day) = 0 THEN 'no_baseline'
         WHEN inverter_rows = 0 THEN 'no_inverter'
         ELSE 'complete' END AS verdict
FROM counted
