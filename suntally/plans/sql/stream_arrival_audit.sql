WITH deliveries AS (
    SELECT arrival_id, site_id, arrived_at, sample, [*COLUMNS('^(kwh|power|current|voltage)_')] AS numbers
    FROM meter_arrivals
)
SELECT arrival_id, site_id, sample,
    CASE WHEN sample IS NULL THEN 'no_time'
         WHEN row_number() OVER same_key > 1
         THEN if(numbers IS NOT DISTINCT FROM first_value(numbers) OVER same_key, 'replay', 'conflict')
         WHEN max(sample) OVER (PARTITION BY site_id ORDER BY arrival_id) > sample THEN 'out_of_order'
         ELSE 'fresh' END AS verdict,
    arrived_at > sample + INTERVAL 60 MINUTE AS too_late
FROM deliveries
WINDOW same_key AS (PARTITION BY site_id, sample ORDER BY arrival_id)
