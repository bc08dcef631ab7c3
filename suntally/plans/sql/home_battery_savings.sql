WITH RECURSIVE months AS MATERIALIZED (
    SELECT site_id, strftime(quarter_start, '%Y-%m') AS period, count(*) AS quarter_count,
        sum(import_wh)::BIGINT AS imported, sum(export_wh)::BIGINT AS exported,
        list([export_wh, import_wh] ORDER BY quarter_start) AS quarters,
        row_number() OVER (PARTITION BY site_id ORDER BY period) AS month_no
    FROM ${quarter_hour_energy}
    WHERE import_wh >= 0 AND export_wh >= 0
    GROUP BY site_id, period
), walk AS (
    -- A state is the charge, the month's charged energy and its discharged energy.
    SELECT site_id, unnest([5, 10, 15]) AS battery_kwh, 0::BIGINT AS month_no, [0, 0, 0]::BIGINT[] AS state
    FROM months
    WHERE month_no = 1
    UNION ALL
    SELECT walk.site_id, battery_kwh, months.month_no, list_reduce(
        [[state[1], 0, 0]] || flatten(
            [[[least(q[1], 125 * battery_kwh), 0], [0, least(q[2], 125 * battery_kwh)]] FOR q IN quarters]
        ),
        lambda s, offer: [
            s[1] + least(offer[1], 1000 * battery_kwh - s[1]) - least(offer[2], s[1]),
            s[2] + least(offer[1], 1000 * battery_kwh - s[1]),
            s[3] + least(offer[2], s[1])
        ]
    )
    FROM walk
    JOIN months ON months.site_id = walk.site_id AND months.month_no = walk.month_no + 1
)
SELECT site_id, battery_kwh, period, quarter_count, imported AS import_wh, exported AS export_wh,
    state[2] AS charged_wh, state[3] AS discharged_wh, state[1] AS closing_wh
FROM walk
JOIN months USING (site_id, month_no)
