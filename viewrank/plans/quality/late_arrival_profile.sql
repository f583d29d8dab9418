WITH delays AS (
    SELECT *, floor((epoch_us(loaded_at) - epoch_us(playback_start)) / 1000000)::BIGINT AS delay
    FROM marked_log
    WHERE event_type_id = 1000 AND playback_start IS NOT NULL
),
placed AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY week_start ORDER BY delay) AS within,
        count(*) OVER (PARTITION BY week_start) AS total
    FROM delays
)
SELECT
    week_start,
    count(*) AS plays,
    count(*) FILTER (delay < 0) AS early_plays,
    count(*) FILTER (loaded_at >= week_start + 7) AS after_close,
    count(*) FILTER (loaded_at >= week_start + 10) AS after_grace,
    min(delay) FILTER (100 * placed.within >= 50 * total) AS delay_p50,
    min(delay) FILTER (100 * placed.within >= 99 * total) AS delay_p99,
    max(delay) AS delay_max
FROM placed
GROUP BY ALL
