WITH corrected AS (
    SELECT
        device_id,
        nullif(dma_id, 0) AS dma_id,
        if(playback_start > loaded_at, loaded_at, playback_start) AS start,
        if(playback_start > loaded_at, NULL, playback_seconds) AS duration
    FROM playback_log
)
SELECT
    start::DATE AS play_day,
    dma_id,
    count(*) AS log_rows,
    count(duration) AS timed_rows,
    count(DISTINCT device_id) AS devices,
    max(start) AS last_start
FROM corrected
WHERE (start < TIMESTAMP '2023-12-25' OR duration < 0) IS NOT TRUE
GROUP BY ALL
