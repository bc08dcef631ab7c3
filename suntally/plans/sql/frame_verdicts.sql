SELECT frame_id, site_id, received_at, payload_bytes, verdict
FROM ${judged_frames}
