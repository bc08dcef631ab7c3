SELECT site_id, counter, sample, lag(sample) OVER w AS previous_sample, value, lag(value) OVER w AS previous_value,
    CASE WHEN lead(value) OVER w >= previous_value THEN 'dip'
         WHEN lag(value, 2) OVER w <= value THEN 'spike'
         WHEN value < previous_value * 0.5 THEN 'restart'
         ELSE 'setback' END AS kind
FROM ${counter_values}
WINDOW w AS (PARTITION BY site_id, counter ORDER BY sample)
QUALIFY value < previous_value
