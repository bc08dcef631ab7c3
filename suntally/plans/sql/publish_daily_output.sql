SELECT site_id, strftime(day, '%Y%m%d')::INTEGER AS d, coalesce(generated_wh, 0) AS g,
    coalesce(exported_wh, 0) AS e, coalesce(peak_w, 0) AS pp, coalesce(consumed_wh, 0) AS c,
    printf('d=%d&g=%d&e=%d&pp=%d&c=%d', d, g, e, pp, c) AS body
FROM ${daily_output_history}
WHERE day IN (DATE '2022-10-31', DATE '2022-11-01')
