SELECT
    device_id,
    list(show_id ORDER BY latest DESC, show_id)[:5] AS show_ids,
    max(latest) AS last_start
FROM (SELECT device_id, show_id, max(playback_start) AS latest FROM views GROUP BY ALL)
GROUP BY device_id
