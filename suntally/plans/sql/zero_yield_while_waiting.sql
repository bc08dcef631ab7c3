SELECT frame_id, site_id, sample, status,
    f.yield_today AS yield_today_raw,
    if(status = 'WAITING', 0, f.yield_today)::DECIMAL(5,1) AS yield_today,
    status = 'WAITING' AND f.yield_today <> 0 AS changed
FROM ${decode_inverter_frames} f
