-- The lines of every telegram begun; trailer_line_no is null if it was never finished.
WITH headed AS (
    SELECT *, max(if(starts_with(line, '/ISK'), line_no, NULL))
        OVER (PARTITION BY site_id, capture_id ORDER BY line_no) AS header_line_no
    FROM (SELECT DISTINCT * FROM meter_lines WHERE line IS NOT NULL)
)
SELECT *, min(if(regexp_matches(line, '^![A-Z0-9]{4}'), line_no, NULL))
    OVER (PARTITION BY site_id, capture_id, header_line_no) AS trailer_line_no
FROM headed
WHERE header_line_no IS NOT NULL
QUALIFY trailer_line_no IS NULL OR line_no <= trailer_line_no
