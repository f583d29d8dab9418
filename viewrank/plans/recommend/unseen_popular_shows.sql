WITH homes AS (
    SELECT
        device_id,
        coalesce((first(dma_id ORDER BY days DESC, dma_id) FILTER (dma_id <> 0))::VARCHAR, 'global')
            AS market
    FROM (SELECT device_id, dma_id, count(DISTINCT play_day) AS days FROM views GROUP BY ALL)
    GROUP BY device_id
)
SELECT
    device_id,
    row_number() OVER (PARTITION BY device_id ORDER BY viewers DESC, show_id)::INT AS rank,
    market,
    show_id,
    viewers
FROM homes
JOIN (SELECT market, show_id, count(DISTINCT device_id) AS viewers FROM market_views GROUP BY ALL)
    USING (market)
ANTI JOIN views USING (device_id, show_id)
QUALIFY rank <= 10
