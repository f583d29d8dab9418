WITH fresh_lists AS (
    SELECT
        week_start,
        market,
        concat_ws(':', 'recommender:popularity:curated', week_start, week_start + 6, market)
            AS result_key,
        list(show_id::VARCHAR ORDER BY rank) AS fresh
    FROM weekly_ranks
    WHERE rank <= 10
    GROUP BY ALL
),
stored_lists AS (
    SELECT result_key, list(id ORDER BY position) AS stored
    FROM stored_items
    WHERE position <= 10
    GROUP BY ALL
)
SELECT
    week_start,
    market,
    CASE
        WHEN payload IS NULL THEN 'missing'
        WHEN fresh IS NOT DISTINCT FROM stored THEN 'current'
        ELSE 'stale'
    END AS state,
    len(list_distinct(list_filter(fresh, lambda id: list_contains(stored, id))))::INT
        AS shared_shows
FROM fresh_lists
LEFT JOIN stored_payloads USING (result_key)
LEFT JOIN stored_lists USING (result_key)
