WITH asked AS (
    SELECT *, date_trunc('hour', requested_at) AS refreshed_at FROM keyed_requests
),
arrivals AS (
    SELECT
        week_start::VARCHAR AS key_start,
        (week_start + 6)::VARCHAR AS key_end,
        market,
        show_id,
        show_title,
        device_id,
        min(loaded_at) AS loaded_at
    FROM market_plays
    WHERE in_week
    GROUP BY ALL
),
charts AS (
    SELECT
        result_key,
        refreshed_at,
        show_id,
        show_title,
        row_number() OVER (
            PARTITION BY result_key, refreshed_at
            ORDER BY count(device_id) DESC, show_id, show_title
        ) AS rank
    FROM (SELECT DISTINCT result_key, key_start, key_end, market, refreshed_at FROM asked)
    JOIN arrivals USING (key_start, key_end, market)
    WHERE loaded_at <= refreshed_at
    GROUP BY result_key, refreshed_at, show_id, show_title
    QUALIFY rank <= 10
),
served AS (
    SELECT request_id, list(show_id ORDER BY rank) AS show_ids
    FROM asked JOIN charts USING (result_key, refreshed_at)
    WHERE rank <= wanted
    GROUP BY request_id
    HAVING bool_and(show_id IS NOT NULL AND show_title IS NOT NULL)
)
SELECT request_id, refreshed_at, coalesce(show_ids, []) AS show_ids
FROM asked LEFT JOIN served USING (request_id)
