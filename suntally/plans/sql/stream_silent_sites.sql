SELECT site_id, arrived_at AS last_seen, arrived_at + INTERVAL 60 MINUTE AS alert_at,
    lead(arrived_at) OVER (PARTITION BY site_id ORDER BY arrived_at) AS resumed_at
FROM (SELECT DISTINCT site_id, arrived_at FROM meter_arrivals)
QUALIFY coalesce(resumed_at, max(arrived_at) OVER ()) > alert_at
