WITH verdicts AS (
    SELECT site_id, 'inverter' AS feed, verdict, count(*) AS n FROM ${frame_verdicts} GROUP BY ALL
    UNION ALL
    SELECT site_id, 'meter', verdict, count(*) FROM ${telegram_verdicts} GROUP BY ALL
)
SELECT site_id, feed, sum(n)::BIGINT AS captured, sum(if(verdict = 'ok', 0, n))::BIGINT AS rejected,
    first(verdict ORDER BY n DESC, verdict) FILTER (verdict <> 'ok') AS main_reason,
    100 * rejected / captured AS rejected_pct
FROM verdicts
GROUP BY site_id, feed
