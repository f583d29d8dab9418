WITH ranked AS (
    SELECT
        week_start,
        market,
        item_type,
        show_id,
        row_number() OVER (
            PARTITION BY week_start, market, item_type
            ORDER BY count(DISTINCT device_id) DESC, show_id
        ) AS rank
    FROM market_plays
    WHERE in_week AND show_id IS NOT NULL
    GROUP BY week_start, market, item_type, show_id
    QUALIFY rank <= 10
)
SELECT
    request_id,
    coalesce(list(show_id ORDER BY rank) FILTER (item_type = 'channel'), []) AS channels,
    coalesce(list(show_id ORDER BY rank) FILTER (item_type = 'show'), []) AS shows,
    coalesce(list(show_id ORDER BY rank) FILTER (item_type = 'vod'), []) AS vods,
    coalesce(list(show_id ORDER BY rank) FILTER (item_type = 'clip'), []) AS clips,
    coalesce(list(show_id ORDER BY rank) FILTER (item_type = 'live_event'), []) AS live_events
FROM context_requests
LEFT JOIN ranked
    ON week_start = date_trunc('week', requested_at)::DATE - 7
    AND market = coalesce(nullif(dma_id, 0)::VARCHAR, 'global')
GROUP BY request_id
