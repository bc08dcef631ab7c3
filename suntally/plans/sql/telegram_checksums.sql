WITH bytes AS (
    SELECT *, array_to_string(lines[:-2] || ['!'], chr(13) || chr(10)) AS checked,
        [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(encode(checked)), '..')] AS b
    FROM ${assemble_telegrams}
), summed AS (
    SELECT *, list_reduce(
        [0::BIGINT] || flatten([[byte, 0, 0, 0, 0, 0, 0, 0] FOR byte IN b]),
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 40961)
    ) AS checksum
    FROM bytes
)
SELECT site_id, capture_id, header_line_no, substring(lines[-1], 2, 4) AS stated,
    printf('%04X', checksum) AS computed, stated = computed AS intact
FROM summed
