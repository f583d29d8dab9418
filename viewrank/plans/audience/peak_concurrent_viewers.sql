WITH edges AS (
    SELECT
        show_id,
        device_id,
        unnest([playback_start, playback_start + to_seconds(floor(playback_seconds))]) AS instant,
        unnest([1, -1]) AS change
    FROM views
    WHERE playback_seconds BETWEEN 1 AND 86400
),
open_views AS (
    SELECT
        show_id,
        instant,
        sum(sum(change)) OVER (PARTITION BY show_id, device_id ORDER BY instant) AS open_after,
        open_after - sum(change) AS open_before
    FROM edges
    GROUP BY show_id, device_id, instant
),
audiences AS (
    SELECT
        show_id,
        instant,
        sum(sign(open_after) - sign(open_before)) OVER (PARTITION BY show_id ORDER BY instant)
            AS audience
    FROM open_views
)
SELECT
    show_id,
    max(audience)::BIGINT AS peak_viewers,
    first(instant ORDER BY audience DESC, instant) AS peak_at
FROM audiences
GROUP BY show_id
