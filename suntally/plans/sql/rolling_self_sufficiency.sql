SELECT today.site_id, today.day, count(*)::INTEGER AS usable_days,
    sum(past.generation)::DECIMAL(18,1) AS generation, sum(past.export_kwh)::DECIMAL(18,3) AS export_kwh,
    sum(past.consumption)::DECIMAL(18,3) AS consumption,
    100 * sum(past.generation - past.export_kwh)::DOUBLE / nullif(sum(past.generation), 0) AS own_usage,
    100 * sum(past.generation - past.export_kwh)::DOUBLE / nullif(sum(past.consumption), 0) AS self_suff
FROM ${usable_days} today
JOIN ${usable_days} past ON past.site_id = today.site_id AND past.day BETWEEN today.day - 29 AND today.day
GROUP BY today.site_id, today.day
