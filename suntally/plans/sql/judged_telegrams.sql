-- Every telegram begun, with its verdict, its time, and its numbers by field.
WITH mapped AS (
    SELECT *, round(try_cast(value AS DECIMAL(38,20)), 3) AS number,
        CASE WHEN field LIKE 'kwh%' THEN 1000000 WHEN field LIKE 'power%' THEN 100
             WHEN field LIKE 'voltage%' THEN 1000 ELSE 32768 END AS too_large,
        if(field LIKE 'current%', '[0-9]+', '[0-9]+\.?[0-9]*|\.[0-9]+') AS pattern,
        if(field = 'sample' AND regexp_matches(value, '^[0-9]{10}[0-5][0-9]'),
           try_strptime('20' || left(value, 12), '%Y%m%d%H%M%S'), NULL) AS sample
    FROM ${meter_observations}
    WHERE field IS NOT NULL
)
SELECT site_id, capture_id, header_line_no, max(sample) AS sample, list(field) AS fields, list(number) AS numbers,
    CASE WHEN trailer_line_no IS NULL THEN 'unfinished'
         WHEN count(field) > count(DISTINCT field) THEN 'repeated_code'
         WHEN count(*) FILTER (field = 'sample') = 0 THEN 'no_time'
         WHEN max(sample) IS NULL THEN 'bad_time'
         WHEN bool_or(field <> 'sample' AND NOT regexp_full_match(value, pattern)) THEN 'bad_number'
         WHEN bool_or(field <> 'sample' AND (number IS NULL OR number >= too_large)) THEN 'overflow'
         ELSE 'ok' END AS verdict
FROM (SELECT DISTINCT site_id, capture_id, header_line_no, trailer_line_no FROM ${telegram_lines})
LEFT JOIN mapped USING (site_id, capture_id, header_line_no)
GROUP BY site_id, capture_id, header_line_no, trailer_line_no
