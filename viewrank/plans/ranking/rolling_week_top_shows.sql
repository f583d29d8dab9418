SELECT
    end_day,
    market,
    row_number() OVER (
        PARTITION BY end_day, market ORDER BY count(DISTINCT device_id) DESC, show_id, show_title
    )::INT AS rank,
    show_id,
    show_title,
    count(DISTINCT device_id) AS viewers,
    count(DISTINCT session_id) AS sessions,
    (sum(micros) + sign(sum(micros)) * 3000000) // 6000000 / 10 AS duration_minutes
FROM (SELECT DISTINCT play_day AS end_day FROM plays)
JOIN market_plays
    ON playback_start BETWEEN end_day - INTERVAL 6 DAY AND end_day + INTERVAL 86399 SECOND
GROUP BY end_day, market, show_id, show_title
QUALIFY rank <= 10
