WITH sides AS (
    SELECT site_id, quarter_start, grid_area, unnest(['need', 'surplus']) AS side,
        unnest([greatest(import_wh - export_wh, 0), greatest(export_wh - import_wh, 0)])::HUGEINT AS amount
    FROM ${quarter_hour_energy} JOIN sites USING (site_id)
    WHERE import_wh >= 0 AND export_wh >= 0 AND grid_area IS NOT NULL
), totals AS (
    SELECT *, sum(amount) OVER (PARTITION BY grid_area, quarter_start, side) AS total FROM sides
), parts AS (
    SELECT *, min(total) OVER (PARTITION BY grid_area, quarter_start) AS shared,
        amount * shared // greatest(total, 1) AS part, amount * shared % greatest(total, 1) AS remainder
    FROM totals
), settled AS (
    SELECT *, part + (
        row_number() OVER (one_side ORDER BY remainder DESC, site_id) <= shared - sum(part) OVER one_side
    )::INT AS settled_wh
    FROM parts
    WINDOW one_side AS (PARTITION BY grid_area, quarter_start, side)
)
SELECT site_id, strftime(quarter_start, '%Y-%m') AS period, grid_area, count(*) // 2 AS quarter_count,
    (sum(amount) FILTER (side = 'need'))::BIGINT AS need_wh,
    (sum(amount) FILTER (side = 'surplus'))::BIGINT AS surplus_wh,
    (sum(settled_wh) FILTER (side = 'need'))::BIGINT AS received_wh,
    (sum(settled_wh) FILTER (side = 'surplus'))::BIGINT AS supplied_wh
FROM settled
GROUP BY site_id, period, grid_area
