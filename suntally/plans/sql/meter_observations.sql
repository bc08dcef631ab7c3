WITH fields(code, field) AS (
    VALUES ('1.0.0', 'sample'), ('1.8.1', 'kwh_in_1'), ('1.8.2', 'kwh_in_2'), ('2.8.1', 'kwh_out_1'),
        ('2.8.2', 'kwh_out_2'), ('1.7.0', 'power_in'), ('2.7.0', 'power_out'),
        ('31.7.0', 'current_l1'), ('51.7.0', 'current_l2'), ('71.7.0', 'current_l3'),
        ('21.7.0', 'power_in_l1'), ('41.7.0', 'power_in_l2'), ('61.7.0', 'power_in_l3'),
        ('22.7.0', 'power_out_l1'), ('42.7.0', 'power_out_l2'), ('62.7.0', 'power_out_l3'),
        ('32.7.0', 'voltage_l1'), ('52.7.0', 'voltage_l2'), ('72.7.0', 'voltage_l3')
), parsed AS (
    SELECT *, unnest(regexp_extract(
        line, '^[0-9]-[0-9]:([0-9]+\.[0-9]\.[0-9])\(([0-9.]*)\*?([^)]*)\)', ['code', 'value', 'unit']
    ))
    FROM ${telegram_lines}
    WHERE trailer_line_no IS NOT NULL
)
SELECT site_id, capture_id, line_no, header_line_no, code, field, value, unit
FROM parsed
LEFT JOIN fields USING (code)
WHERE code <> ''
