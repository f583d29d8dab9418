WITH shows AS (
    SELECT
        week_start,
        show_id,
        show_title,
        count(DISTINCT device_id) AS viewers_all,
        count(DISTINCT device_id) FILTER (NOT internal) AS viewers_public,
        bool_or(NOT internal) AS is_public
    FROM marked_log JOIN show_catalog USING (content_id)
    WHERE event_type_id = 1000 AND in_week
    GROUP BY ALL
)
SELECT
    * EXCLUDE (is_public),
    row_number() OVER (PARTITION BY week_start ORDER BY viewers_all DESC, show_id, show_title)::INT
        AS rank_all,
    CASE WHEN is_public THEN row_number() OVER (
        PARTITION BY week_start, is_public ORDER BY viewers_public DESC, show_id, show_title
    )::INT END AS rank_public
FROM shows
QUALIFY rank_all <= 10 OR rank_public <= 10
