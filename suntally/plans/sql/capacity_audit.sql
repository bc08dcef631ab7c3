WITH declared AS (
    SELECT site_id, capacity_kwp, [p.panel_count::BIGINT * p.panel_wp FOR p IN panels] AS watts FROM sites
), peaks AS (
    SELECT site_id, max(power_ac)::INTEGER AS peak_w FROM inverter_readings GROUP BY site_id
)
SELECT site_id, capacity_kwp,
    if(list_count(watts) = len(watts), list_sum(watts)::DECIMAL(28,0) * 0.001, NULL)::DECIMAL(28,3) AS panel_kwp,
    peak_w,
    CASE WHEN declared.site_id IS NULL THEN 'unregistered'
         WHEN capacity_kwp IS NULL OR capacity_kwp <= 0 THEN 'no_capacity'
         WHEN abs(panel_kwp - capacity_kwp) > 0.01 * capacity_kwp THEN 'panel_mismatch'
         WHEN peak_w IS NULL OR peak_w <= 0 THEN 'no_output'
         WHEN peak_w > 1000 * capacity_kwp THEN 'over_capacity'
         ELSE 'ok' END AS verdict
FROM declared
FULL JOIN peaks USING (site_id)
