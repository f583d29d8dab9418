SELECT *, row_number() OVER (ORDER BY viewers DESC, show_id, show_title)::INT AS rank
FROM (
    SELECT
        show_title,
        show_id,
        count(DISTINCT device_id) AS viewers,
        count(DISTINCT session_id) AS sessions,
        (sum(micros) + sign(sum(micros)) * 3000000) // 6000000 / 10 AS duration_minutes
    FROM plays
    WHERE playback_start BETWEEN '2024-01-01 00:00:00' AND '2024-01-07 23:59:59'
    GROUP BY ALL
)
QUALIFY rank <= 10
