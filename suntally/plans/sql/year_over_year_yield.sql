WITH whole_numbers AS (
    SELECT site_id, left(period, 4) AS year, if(grain = 'month', right(period, 2)::INTEGER, NULL) AS month, yield_kwh,
        (yield_kwh * 1000)::BIGINT AS wh, nullif((capacity_kwp * 1000)::BIGINT, 0) AS wp
    FROM ${period_yield}
    LEFT JOIN sites USING (site_id)
), cells AS (
    SELECT *, (20 * wh + abs(wp)) // (2 * wp) * 0.1 AS monthly, (200 * wh + abs(wp)) // (2 * wp) * 0.01 AS yearly,
        if(month IS NULL, yearly, monthly)::DECIMAL(18,2) AS per_kwp,
        concat(yield_kwh, '(', if(month IS NULL, yearly::VARCHAR, monthly::VARCHAR), ')') AS label
    FROM whole_numbers
)
SELECT base.site_id, base.month, base.yield_kwh AS base_yield, other.yield_kwh AS other_yield,
    base.per_kwp AS base_per_kwp, other.per_kwp AS other_per_kwp,
    base.label AS base_label, coalesce(other.label, '()') AS other_label
FROM cells base
LEFT JOIN cells other
    ON other.site_id = base.site_id AND other.year = '2022' AND other.month IS NOT DISTINCT FROM base.month
WHERE base.year = '2021' AND (base.month IS NOT NULL OR other.site_id IS NOT NULL)
