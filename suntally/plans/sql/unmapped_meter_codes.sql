SELECT code, count(*) AS line_count, count(DISTINCT (site_id, capture_id, header_line_no)) AS telegram_count,
    count(DISTINCT site_id) AS site_count, max(length(value))::INTEGER AS longest_value
FROM ${meter_observations}
WHERE field IS NULL
GROUP BY code
