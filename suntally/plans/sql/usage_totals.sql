WITH summed AS (
    SELECT site_id, min(period_start) AS period_start, max(period_end) AS period_end,
        sum(day_count)::INTEGER AS day_count,
        if(bool_or(import_kwh IS NULL), NULL, sum(import_kwh))::DECIMAL(18,3) AS import_kwh,
        if(bool_or(export_kwh IS NULL), NULL, sum(export_kwh))::DECIMAL(18,3) AS export_kwh,
        if(bool_or(net_usage IS NULL), NULL, sum(net_usage))::DECIMAL(18,3) AS net_usage,
        if(bool_or(consumption IS NULL), NULL, sum(consumption))::DECIMAL(18,3) AS consumption,
        if(bool_or(generation IS NULL), NULL, sum(generation))::DECIMAL(18,1) AS generation
    FROM ${usage_report}
    GROUP BY site_id
)
SELECT summed.*,
    100 * (generation - export_kwh)::DOUBLE / nullif(generation, 0) AS own_usage,
    100 * (generation - export_kwh)::DOUBLE / nullif(consumption, 0) AS self_suff,
    generation::DOUBLE / day_count / nullif(capacity_kwp, 0) AS r_prod,
    consumption::DOUBLE / day_count AS r_usage
FROM summed
LEFT JOIN sites USING (site_id)
