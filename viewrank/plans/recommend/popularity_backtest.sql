WITH lists AS (
    SELECT
        week_start + 7 AS next_week,
        market,
        list(show_id ORDER BY viewers DESC, show_id)[:10] AS shows
    FROM (
        SELECT week_start, market, show_id, count(DISTINCT device_id) AS viewers
        FROM market_views
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    week_start,
    dma_id,
    count(DISTINCT device_id) AS devices,
    count(DISTINCT device_id) FILTER (list_contains(own.shows, show_id)) AS market_hits,
    count(DISTINCT device_id) FILTER (list_contains(overall.shows, show_id)) AS global_hits,
    market_hits / devices AS market_hit_rate,
    global_hits / devices AS global_hit_rate
FROM views
LEFT JOIN lists AS own ON own.next_week = week_start AND own.market = dma_id::VARCHAR
LEFT JOIN lists AS overall ON overall.next_week = week_start AND overall.market = 'global'
WHERE dma_id <> 0
GROUP BY week_start, dma_id
