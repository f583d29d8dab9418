SELECT
    playback_start::DATE AS play_day,
    event_type_id,
    count(*) AS event_count,
    count(DISTINCT device_id) AS devices,
    count(DISTINCT session_id) AS sessions
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM playback_log)
GROUP BY ALL
