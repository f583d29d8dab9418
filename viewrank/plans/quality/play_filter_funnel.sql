SELECT
    play_day,
    CASE
        WHEN event_type_id IS DISTINCT FROM 1000 THEN 'other_event'
        WHEN playback_start IS NULL THEN 'no_start'
        WHEN internal THEN 'internal'
        WHEN known IS NULL THEN 'uncatalogued'
        WHEN device_id IS NULL THEN 'no_device'
        ELSE 'counted'
    END AS outcome,
    count(*) AS log_rows,
    count(DISTINCT device_id) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY play_day) AS day_share
FROM marked_log
LEFT JOIN (SELECT DISTINCT content_id AS known FROM show_catalog) ON content_id = known
GROUP BY play_day, outcome
