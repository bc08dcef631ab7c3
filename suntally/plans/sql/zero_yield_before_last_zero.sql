WITH turns AS (
    SELECT site_id, sample::DATE AS day, max(sample) FILTER (yield_today = 0) AS turn
    FROM inverter_readings
    GROUP BY ALL
), zeroed AS (
    SELECT r.site_id, sample, r.yield_today AS yield_today_raw,
        if(sample < turn, 0, r.yield_today)::DECIMAL(4,1) AS yield_today
    FROM inverter_readings r
    JOIN turns ON turns.site_id = r.site_id AND day = sample::DATE
)
SELECT *, yield_today IS DISTINCT FROM yield_today_raw AS changed FROM zeroed
