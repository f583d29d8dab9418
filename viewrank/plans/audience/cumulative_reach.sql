SELECT *, sum(new_viewers) OVER (PARTITION BY show_id ORDER BY play_day)::BIGINT AS reach
FROM (
    SELECT
        show_id,
        play_day,
        count(DISTINCT device_id) AS viewers,
        count(DISTINCT device_id) FILTER (play_day = first_day) AS new_viewers
    FROM views
    JOIN (SELECT show_id, device_id, min(play_day) AS first_day FROM views GROUP BY ALL)
        USING (show_id, device_id)
    GROUP BY ALL
)
