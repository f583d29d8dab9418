SELECT
    content_id,
    count(*) AS plays,
    count(DISTINCT device_id) AS viewers,
    min(playback_start) AS first_play,
    max(playback_start) AS last_play,
    (sum(micros) + sign(sum(micros)) * 3000000) // 6000000 / 10 AS duration_minutes
FROM counted_rows ANTI JOIN show_catalog USING (content_id)
WHERE content_id IS NOT NULL
GROUP BY ALL
