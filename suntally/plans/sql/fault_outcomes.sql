-- The frames that inverter_fault_risk scores, and whether an error followed.
WITH frames AS MATERIALIZED ${frame_series}
SELECT frame_id, site_id, received_at, EXISTS (
    FROM frames later
    WHERE later.site_id = frames.site_id AND later.status = 'ERROR'
      AND later.received_at > frames.received_at AND later.received_at <= frames.received_at + INTERVAL 10 MINUTE
) AS fails_soon
FROM frames
WHERE status = 'NORMAL' AND received_at >= TIMESTAMP '2022-10-01 00:00:00'
