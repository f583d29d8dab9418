SELECT *, row_number() OVER (ORDER BY viewers DESC, show_id, show_title)::INT AS rank
FROM (
    SELECT
        show_title,
        show_id,
        count(DISTINCT device_id) AS viewers,
        count(DISTINCT session_id) AS sessions,
        (sum(micros) + sign(sum(micros)) * 3000000) // 6000000 / 10 AS duration_minutes
    FROM plays
    WHERE dma_id = 502 AND playback_start BETWEEN '2024-01-15 00:00:00' AND '2024-01-28 00:00:00'
    GROUP BY ALL
)
QUALIFY rank <= 20
