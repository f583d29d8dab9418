WITH counts AS (
    SELECT
        *,
        market_viewers * (SELECT count(DISTINCT device_id) FROM views) AS observed,
        global_viewers * market_devices AS expected
    FROM (
        SELECT dma_id, show_id, count(DISTINCT device_id) AS market_viewers FROM views GROUP BY ALL
    )
    JOIN (SELECT show_id, count(DISTINCT device_id) AS global_viewers FROM views GROUP BY ALL)
        USING (show_id)
    JOIN (SELECT dma_id, count(DISTINCT device_id) AS market_devices FROM views GROUP BY ALL)
        USING (dma_id)
)
SELECT
    dma_id,
    row_number() OVER (
        PARTITION BY dma_id ORDER BY observed / expected DESC, market_viewers DESC, show_id
    )::INT AS rank,
    show_id,
    market_viewers,
    global_viewers,
    observed / expected AS lift
FROM counts
WHERE dma_id <> 0 AND market_viewers >= 3 AND observed > expected
QUALIFY rank <= 10
