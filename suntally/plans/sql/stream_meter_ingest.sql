SELECT site_id, sample,
    numbers[list_position(fields, 'kwh_in_1')]::DECIMAL(9,3) AS kwh_in_1,
    numbers[list_position(fields, 'kwh_in_2')]::DECIMAL(9,3) AS kwh_in_2,
    numbers[list_position(fields, 'kwh_out_1')]::DECIMAL(9,3) AS kwh_out_1,
    numbers[list_position(fields, 'kwh_out_2')]::DECIMAL(9,3) AS kwh_out_2,
    numbers[list_position(fields, 'power_in')]::DECIMAL(5,3) AS power_in,
    numbers[list_position(fields, 'power_out')]::DECIMAL(5,3) AS power_out,
    numbers[list_position(fields, 'current_l1')]::SMALLINT AS current_l1,
    numbers[list_position(fields, 'current_l2')]::SMALLINT AS current_l2,
    numbers[list_position(fields, 'current_l3')]::SMALLINT AS current_l3,
    numbers[list_position(fields, 'power_in_l1')]::DECIMAL(5,3) AS power_in_l1,
    numbers[list_position(fields, 'power_in_l2')]::DECIMAL(5,3) AS power_in_l2,
    numbers[list_position(fields, 'power_in_l3')]::DECIMAL(5,3) AS power_in_l3,
    numbers[list_position(fields, 'power_out_l1')]::DECIMAL(5,3) AS power_out_l1,
    numbers[list_position(fields, 'power_out_l2')]::DECIMAL(5,3) AS power_out_l2,
    numbers[list_position(fields, 'power_out_l3')]::DECIMAL(5,3) AS power_out_l3,
    numbers[list_position(fields, 'voltage_l1')]::DECIMAL(6,3) AS voltage_l1,
    numbers[list_position(fields, 'voltage_l2')]::DECIMAL(6,3) AS voltage_l2,
    numbers[list_position(fields, 'voltage_l3')]::DECIMAL(6,3) AS voltage_l3
FROM ${judged_telegrams}
WHERE verdict = 'ok'
QUALIFY row_number() OVER (PARTITION BY site_id, sample ORDER BY capture_id, header_line_no) = 1
