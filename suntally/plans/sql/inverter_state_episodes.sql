WITH marked AS (
    SELECT site_id, received_at, status,
        lag(status) OVER w = status AND received_at <= lag(received_at) OVER w + INTERVAL 15 MINUTE AS continues,
        if(lead(received_at) OVER w <= received_at + INTERVAL 15 MINUTE, lead(status) OVER w, NULL) AS next_status
    FROM ${frame_series}
    WINDOW w AS (PARTITION BY site_id ORDER BY received_at)
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY site_id ORDER BY received_at) AS episode
    FROM marked
)
SELECT site_id, min(received_at) AS episode_start, max(received_at) AS episode_end, status,
    count(*) AS frame_count, last(next_status ORDER BY received_at) AS next_status
FROM numbered
GROUP BY site_id, episode, status
