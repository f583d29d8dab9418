SELECT
    window_start,
    row_number() OVER (
        PARTITION BY window_start ORDER BY count(DISTINCT device_id) DESC, show_id
    )::INT AS rank,
    show_id,
    count(DISTINCT device_id) AS viewers
FROM (
    SELECT
        *,
        time_bucket(INTERVAL 15 MINUTE, playback_start) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM views
)
GROUP BY window_start, show_id
QUALIFY rank <= 5
