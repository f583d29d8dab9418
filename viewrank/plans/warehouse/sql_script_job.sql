SELECT
    show_id,
    count(DISTINCT content_id) AS contents,
    count(DISTINCT content_id) FILTER (playback_start IS NULL) AS idle_contents,
    count(DISTINCT device_id) AS viewers,
    max(playback_start) AS last_play
FROM show_catalog
LEFT JOIN (
    FROM counted_rows
    WHERE playback_start BETWEEN TIMESTAMP '2024-01-15' AND TIMESTAMP '2024-02-11 23:59:59'
) USING (content_id)
WHERE show_id IS NOT NULL
GROUP BY show_id
