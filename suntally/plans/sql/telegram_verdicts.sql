SELECT site_id, capture_id, header_line_no, verdict
FROM ${judged_telegrams}
