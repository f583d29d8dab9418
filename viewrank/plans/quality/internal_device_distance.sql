WITH RECURSIVE reached(device_id, hops) USING KEY (device_id) AS (
    SELECT DISTINCT device_id, 0 FROM marked_log WHERE internal AND device_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT other_device_id, hops + 1
    FROM reached JOIN device_links USING (device_id)
    WHERE other_device_id NOT IN (SELECT device_id FROM recurring.reached)
)
SELECT device_id, hops, count(*) FILTER (event_type_id = 1000 AND NOT internal) AS public_plays
FROM reached JOIN marked_log USING (device_id)
GROUP BY ALL
