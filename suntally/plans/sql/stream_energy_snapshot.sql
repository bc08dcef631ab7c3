WITH moments AS (SELECT site_id, max(sample) AS as_of FROM ${both_feeds} GROUP BY site_id)
SELECT * FROM ${energy_snapshot}
