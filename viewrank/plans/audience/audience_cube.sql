SELECT
    grouping(week_start, dma_id, platform_id)::INT AS rolled_up,
    week_start,
    dma_id,
    platform_id,
    count(*) AS plays,
    count(DISTINCT device_id) AS viewers,
    count(DISTINCT session_id) AS sessions
FROM counted_rows
GROUP BY CUBE (week_start, dma_id, platform_id)
HAVING count(*) > 0
