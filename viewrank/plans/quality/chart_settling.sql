WITH waits AS (SELECT unnest([0, 6, 24, 72, 168, NULL]) AS hours_waited),
charts AS (
    SELECT
        week_start,
        market,
        hours_waited,
        list(struct_pack(show_id, show_title) ORDER BY viewers DESC, show_id, show_title)[:10]
            AS shows
    FROM (
        SELECT
            week_start, market, hours_waited, show_id, show_title,
            count(DISTINCT device_id) AS viewers
        FROM market_plays
        JOIN waits ON coalesce(loaded_at <= week_start + 7 + to_hours(hours_waited), true)
        WHERE in_week
        GROUP BY ALL
    )
    GROUP BY ALL
),
finals AS (
    SELECT week_start, market, shows AS final, unnest([0, 6, 24, 72, 168]) AS hours_waited
    FROM charts
    WHERE charts.hours_waited IS NULL
)
SELECT
    week_start,
    hours_waited,
    count(*) AS lists,
    count(*) FILTER (list_sort(shows) IS NOT DISTINCT FROM list_sort(final)) AS same_shows,
    count(*) FILTER (shows IS NOT DISTINCT FROM final) AS same_order
FROM finals LEFT JOIN charts USING (week_start, market, hours_waited)
GROUP BY ALL
