WITH RECURSIVE reachable(root, device_id) AS (
    SELECT DISTINCT device_id, device_id FROM views
    UNION
    SELECT root, other_device_id FROM reachable JOIN device_links USING (device_id)
),
homes AS (SELECT root AS device_id, min(reachable.device_id) AS home FROM reachable GROUP BY root)
SELECT
    week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY count(DISTINCT home) DESC, show_id)::INT
        AS rank,
    show_id,
    count(DISTINCT home) AS households,
    count(DISTINCT device_id) AS viewers
FROM views JOIN homes USING (device_id)
WHERE in_week
GROUP BY week_start, show_id
QUALIFY rank <= 10
