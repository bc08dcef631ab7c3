SELECT site_id, capture_id, header_line_no, trailer_line_no,
    row_number() OVER (PARTITION BY site_id, capture_id ORDER BY header_line_no)::INTEGER AS telegram_no,
    list(if(ends_with(line, chr(13)), left(line, length(line) - 1), line) ORDER BY line_no) AS lines
FROM ${telegram_lines}
WHERE trailer_line_no IS NOT NULL
GROUP BY site_id, capture_id, header_line_no, trailer_line_no
