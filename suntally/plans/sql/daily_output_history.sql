SELECT site_id, day, (1000 * generation)::BIGINT AS generated_wh, (1000 * export_kwh)::BIGINT AS exported_wh,
    peak_w, (1000 * consumption)::BIGINT AS consumed_wh
FROM ${daily_balance}
