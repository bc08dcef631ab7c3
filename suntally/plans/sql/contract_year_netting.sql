WITH years AS (
    SELECT site_id, unnest(range(1, 200))::INTEGER AS contract_year,
        coalesce(contract_start, DATE '2021-01-01') AS since
    FROM (SELECT DISTINCT site_id FROM meter_readings)
    LEFT JOIN sites USING (site_id)
), rises AS (
    SELECT m.site_id, contract_year, year_start, count(DISTINCT sample::DATE)::INTEGER AS reporting_days,
        (max(kwh_in_1) - min(kwh_in_1))::DECIMAL(18,3) AS in_1,
        (max(kwh_in_2) - min(kwh_in_2))::DECIMAL(18,3) AS in_2,
        (max(kwh_out_1) - min(kwh_out_1))::DECIMAL(18,3) AS out_1,
        (max(kwh_out_2) - min(kwh_out_2))::DECIMAL(18,3) AS out_2
    FROM meter_readings m
    ASOF JOIN (SELECT *, (since + to_years(contract_year - 1))::DATE AS year_start FROM years) y
        ON y.site_id = m.site_id AND sample::DATE >= year_start
    GROUP BY ALL
)
SELECT *, (in_1 - out_1)::DECIMAL(18,3) AS net_1, (in_2 - out_2)::DECIMAL(18,3) AS net_2,
    (net_1 + net_2)::DECIMAL(18,3) AS net_usage
FROM rises
