SELECT site_id, day, grid_area, count(*) OVER peers AS peer_count, specific_yield,
    median(specific_yield) OVER peers AS peer_median, specific_yield / peer_median AS ratio,
    ratio < 0.7 AS underperforms
FROM ${specific_yields}
WHERE grid_area IS NOT NULL
WINDOW peers AS (PARTITION BY grid_area, day)
QUALIFY peer_count >= 3
