SELECT
    loaded_at::DATE AS loaded_day,
    CASE
        WHEN playback_start IS NULL THEN 'no_start'
        WHEN event_type_id IS NULL THEN 'no_event_type'
        WHEN content_id IS NULL THEN 'no_content'
        WHEN NOT isfinite(playback_seconds) THEN 'bad_duration'
        ELSE 'accepted'
    END AS status,
    count(*) AS log_rows,
    count(DISTINCT playback_start::DATE) AS play_days
FROM playback_log
GROUP BY ALL
