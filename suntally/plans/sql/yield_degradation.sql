WITH days AS ${specific_yields},
pairs AS (
    SELECT later.site_id, later.generation::DOUBLE / earlier.generation AS ratio,
        ratio / median(ratio) OVER (PARTITION BY later.day) AS relative_ratio
    FROM days later
    JOIN days earlier ON earlier.site_id = later.site_id AND year(earlier.day) = year(later.day) - 1
        AND strftime(earlier.day, '%m-%d') = strftime(later.day, '%m-%d')
)
SELECT site_id, count(*) AS pair_count, 100 * (median(ratio) - 1) AS change_pct,
    median(relative_ratio) AS relative_index
FROM pairs
GROUP BY site_id
HAVING pair_count >= 30
