WITH entries AS (
    SELECT *, (capacity_kwp * 1000)::BIGINT AS wp,
        (((20000 * yield_kwh)::BIGINT + wp) // (2 * wp) * 0.1)::DECIMAL(18,1) AS per_kwp
    FROM ${period_yield}
    JOIN (FROM sites WHERE grid_area IS NOT NULL AND capacity_kwp > 0) USING (site_id)
    WHERE grain = 'month'
)
SELECT grid_area, period,
    row_number() OVER (PARTITION BY grid_area, period ORDER BY per_kwp DESC, site_id)::INTEGER AS place,
    site_id, yield_kwh, per_kwp, count(*) OVER (PARTITION BY grid_area, period) AS contenders
FROM entries
WHERE per_kwp > 0 AND per_kwp <= 300
QUALIFY place <= 10
