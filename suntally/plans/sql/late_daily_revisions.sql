WITH merged AS ${append_new_meter_readings},
revised AS (WITH meter_readings AS (FROM merged) SELECT * FROM ${daily_output_history}),
published AS ${daily_output_history}
SELECT changed.*, if(published.site_id IS NULL, 'insert', 'update') AS change,
    published.exported_wh AS old_exported_wh, published.consumed_wh AS old_consumed_wh
FROM (FROM revised EXCEPT FROM published) changed
LEFT JOIN published ON published.site_id = changed.site_id AND published.day = changed.day
