WITH steps AS (
    SELECT *, value - lag(value) OVER w AS step,
        (epoch_us(sample) - epoch_us(lag(sample) OVER w)) // 1000000 AS elapsed
    FROM ${counter_values}
    WINDOW w AS (PARTITION BY site_id, counter ORDER BY sample)
)
SELECT site_id, counter, strftime(sample, '%Y-%m') AS period,
    sum(if(step BETWEEN 0 AND 0.1 + 0.01 * elapsed, step, 0))::DECIMAL(18,3) AS energy_kwh,
    count(*) AS step_count, count(*) FILTER (step NOT BETWEEN 0 AND 0.1 + 0.01 * elapsed) AS skipped_steps
FROM steps
WHERE step IS NOT NULL
GROUP BY ALL
