SELECT
    session_id,
    unnest(first(
        struct_pack(device_id, content_id, dma_id)
        ORDER BY playback_start, device_id, content_id, dma_id
    )),
    min(playback_start) AS first_start,
    max(playback_start) AS last_start,
    count(*) AS plays,
    count(DISTINCT device_id) AS devices,
    count(DISTINCT content_id) AS contents,
    sum(micros) / 1000000 AS watched_seconds
FROM counted_rows
WHERE session_id IS NOT NULL
GROUP BY session_id
