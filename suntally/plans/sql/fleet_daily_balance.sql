SELECT if(grouping(area) = 0, 'area', 'fleet') AS scope, coalesce(area, 'all') AS grid_area, day,
    count(*) AS site_count, sum(import_kwh)::DECIMAL(18,3) AS import_kwh,
    sum(export_kwh)::DECIMAL(18,3) AS export_kwh, sum(generation)::DECIMAL(18,1) AS generation,
    sum(consumption)::DECIMAL(18,3) AS consumption,
    100 * sum(generation - export_kwh)::DOUBLE / nullif(sum(consumption), 0) AS self_suff
FROM (SELECT *, coalesce(grid_area, 'unknown') AS area FROM ${usable_days} LEFT JOIN sites USING (site_id))
GROUP BY day, ROLLUP (area)
