SELECT
    device_id,
    sum(day_plays)::BIGINT AS plays,
    count(*) AS active_days,
    count(*) FILTER (markets > 2 OR contents > 12) AS implausible_days,
    max(markets) AS most_markets,
    max(contents) AS most_contents
FROM (
    SELECT
        device_id,
        count(*) AS day_plays,
        count(DISTINCT nullif(dma_id, 0)) AS markets,
        count(DISTINCT content_id) AS contents
    FROM counted_rows
    WHERE device_id IS NOT NULL AND play_day IS NOT NULL
    GROUP BY device_id, play_day
)
GROUP BY device_id
HAVING implausible_days >= 2
