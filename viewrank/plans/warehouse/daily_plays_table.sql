SELECT
    play_day,
    count(*) AS plays,
    count(DISTINCT device_id) AS viewers,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT show_id) AS shows,
    (sum(micros) + sign(sum(micros)) * 3000000) // 6000000 / 10 AS duration_minutes
FROM plays
GROUP BY ALL
