WITH RECURSIVE reachable(root, device_id) AS (
    SELECT DISTINCT device_id, device_id FROM playback_log WHERE device_id IS NOT NULL
    UNION
    SELECT root, other_device_id FROM reachable JOIN device_links USING (device_id)
)
SELECT root AS device_id, min(reachable.device_id) AS household_id, count(*) AS household_size
FROM reachable
GROUP BY root
