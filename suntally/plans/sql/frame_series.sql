-- The first frame with a sound envelope per site and time.
SELECT *
FROM ${judged_frames}
WHERE verdict NOT IN ('length', 'header', 'checksum', 'clock', 'status')
QUALIFY row_number() OVER (PARTITION BY site_id, received_at ORDER BY frame_id) = 1
