WITH refreshes AS (
    SELECT week_start, week_start + to_hours(unnest(range(1, 169))) AS refreshed_at
    FROM (SELECT DISTINCT week_start FROM plays)
),
arrivals AS (
    SELECT week_start, show_id, show_title, device_id, min(loaded_at) AS loaded_at
    FROM plays
    WHERE in_week
    GROUP BY ALL
)
SELECT
    week_start,
    refreshed_at,
    row_number() OVER (
        PARTITION BY refreshed_at ORDER BY count(device_id) DESC, show_id, show_title
    )::INT AS rank,
    show_id,
    show_title,
    count(device_id) AS viewers
FROM refreshes JOIN arrivals USING (week_start)
WHERE loaded_at <= refreshed_at
GROUP BY week_start, refreshed_at, show_id, show_title
QUALIFY rank <= 10
