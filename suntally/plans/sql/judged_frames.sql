-- Each distinct frame with its registers and its verdict. b holds the payload's bytes, counted from 1.
WITH bytes AS (
    SELECT frame_id, site_id, received_at, octet_length(payload)::INTEGER AS payload_bytes,
        [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(payload), '..')] AS b
    FROM (SELECT DISTINCT * FROM inverter_frames)
), decoded AS (
    SELECT *,
        list_reduce(
            [65535::BIGINT] || flatten([[byte, 0, 0, 0, 0, 0, 0, 0] FOR byte IN b[3:151]]),
            lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 40961)
        ) AS checksum,
        CASE WHEN b[9] < 24 AND b[10] < 60 AND b[11] < 60 THEN
            try_cast(printf('%d-%d-%d %02d:%02d:%02d', 2000 + b[6], b[7], b[8], b[9], b[10], b[11]) AS TIMESTAMP)
        END AS device_time,
        ['WAITING', 'NORMAL', 'ERROR', 'CHECKING'][256 * b[64] + b[65] + 1] AS status,
        (256 * b[12] + b[13]) * 0.1 AS voltage_dc_1,
        (256 * b[16] + b[17]) * 0.1 AS voltage_dc_2,
        (256 * b[20] + b[21]) * 0.1 AS voltage_dc_3,
        (256 * b[24] + b[25]) * 0.1 AS voltage_dc_4,
        (256 * b[14] + b[15]) * 0.1 AS current_dc_1,
        (256 * b[18] + b[19]) * 0.1 AS current_dc_2,
        (256 * b[22] + b[23]) * 0.1 AS current_dc_3,
        (256 * b[26] + b[27]) * 0.1 AS current_dc_4,
        (256 * b[42] + b[43]) * 0.1 AS voltage_ac_1,
        if(b[44:45] = [255, 255], 0, 256 * b[44] + b[45]) * 0.1 AS voltage_ac_2,
        if(b[46:47] = [255, 255], 0, 256 * b[46] + b[47]) * 0.1 AS voltage_ac_3,
        (256 * b[48] + b[49]) * 0.1 AS current_ac_1,
        if(b[44:45] = [255, 255], 0, 256 * b[50] + b[51]) * 0.1 AS current_ac_2,
        if(b[46:47] = [255, 255], 0, 256 * b[52] + b[53]) * 0.1 AS current_ac_3,
        (256 * b[54] + b[55]) * 0.01 AS frequency_ac_1,
        if(b[44:45] = [255, 255], 0, 256 * b[56] + b[57]) * 0.01 AS frequency_ac_2,
        if(b[46:47] = [255, 255], 0, 256 * b[58] + b[59]) * 0.01 AS frequency_ac_3,
        256 * b[62] + b[63] AS power_ac,
        (256 * b[88] + b[89]) * 0.1 AS temperature,
        (256 * b[94] + b[95]) * 0.1 AS yield_today,
        (16777216 * b[96] + 65536 * b[97] + 256 * b[98] + b[99]) * 0.1 AS yield_total,
        256 * b[102] + b[103] AS working_hours
    FROM bytes
)
SELECT * EXCLUDE (b),
    CASE WHEN payload_bytes IS DISTINCT FROM 153 THEN 'length'
         WHEN b[1:2] <> [170, 85] THEN 'header'
         WHEN checksum <> b[152] + 256 * b[153] THEN 'checksum'
         WHEN device_time IS NULL THEN 'clock'
         WHEN status IS NULL THEN 'status'
         WHEN yield_today > 6500 THEN 'yield_today'
         WHEN yield_total > 4000000 THEN 'yield_total'
         WHEN greatest(voltage_dc_1, voltage_dc_2, current_dc_1, current_dc_2, voltage_ac_1, voltage_ac_2,
                       voltage_ac_3, current_ac_1, current_ac_2, current_ac_3, yield_today) >= 1000
           OR greatest(frequency_ac_1, frequency_ac_2, frequency_ac_3, temperature) >= 100
           OR yield_total >= 100000
           OR greatest(power_ac, round(voltage_dc_1 * current_dc_1), round(voltage_dc_2 * current_dc_2)) > 32767
         THEN 'overflow'
         ELSE 'ok' END AS verdict
FROM decoded
