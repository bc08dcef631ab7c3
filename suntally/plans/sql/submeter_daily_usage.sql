WITH checked AS MATERIALIZED ${telegram_checksums}, sound AS (
    SELECT site_id, capture_id, header_line_no FROM checked WHERE intact
), sound_lines AS (
    SELECT site_id, capture_id, header_line_no, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM ${assemble_telegrams}
    SEMI JOIN sound USING (site_id, capture_id, header_line_no)
), parsed AS (
    SELECT *, line[3]::INTEGER AS channel, try_strptime('20' || line[12:23], '%Y%m%d%H%M%S') AS written,
        written - to_hours(if(line[24] = 'S', 2, 1)) AS instant, line[27:-5]::DECIMAL(9,3) AS volume
    FROM sound_lines
    WHERE regexp_full_match(line, '0-[0-9]:24\.2\.1\([0-9]{10}[0-5][0-9][SW]\)\([0-9]{1,6}\.[0-9]{1,3}\*m3\)')
), kept AS (
    FROM parsed
    WHERE written IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, channel, instant ORDER BY capture_id, header_line_no, place) = 1
), steps AS (
    SELECT *, volume - lag(volume) OVER in_order AS step,
        date_diff('second', lag(instant) OVER in_order, instant) AS lasted, step >= 0 AND lasted <= 86400 AS usable
    FROM kept
    WINDOW in_order AS (PARTITION BY site_id, channel ORDER BY instant)
)
SELECT site_id, channel, written::DATE AS day, count(*) AS reading_count, arg_max(volume, instant) AS closing_m3,
    (sum(step) FILTER (usable))::DECIMAL(18,3) AS usage_m3, (sum(lasted) FILTER (usable))::BIGINT AS covered_seconds,
    count(*) FILTER (NOT usable) AS skipped_steps
FROM steps
GROUP BY ALL
