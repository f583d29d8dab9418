WITH gaps AS (
    SELECT
        *,
        playback_start - lag(playback_start) OVER (PARTITION BY device_id ORDER BY playback_start)
            AS gap
    FROM counted_rows
    WHERE device_id IS NOT NULL AND playback_start IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > INTERVAL 30 MINUTE)
            OVER (PARTITION BY device_id ORDER BY playback_start) AS visit
    FROM gaps
)
SELECT
    device_id,
    min(playback_start) AS first_start,
    max(playback_start) AS last_start,
    count(*) AS plays,
    count(DISTINCT content_id) AS contents
FROM numbered
GROUP BY device_id, visit
