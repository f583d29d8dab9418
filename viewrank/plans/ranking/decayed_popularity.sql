SELECT market, show_id, count(*) AS viewers, sum(pow(0.5, age / 7)) AS score
FROM (
    SELECT market, show_id, device_id, DATE '2024-02-11' - max(play_day) AS age
    FROM market_views
    WHERE play_day <= DATE '2024-02-11'
    GROUP BY ALL
)
GROUP BY ALL
