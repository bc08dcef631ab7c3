-- The days with a believable generation per kWp.
SELECT site_id, day, grid_area, capacity_kwp, generation, generation::DOUBLE / capacity_kwp AS specific_yield
FROM ${daily_inverter_summary}
JOIN sites USING (site_id)
WHERE capacity_kwp > 0 AND generation > 0 AND generation <= 10 * capacity_kwp
