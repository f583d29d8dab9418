WITH clean AS (
    SELECT *
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM counted_rows)
    JOIN (SELECT DISTINCT content_id, show_id, show_title FROM show_catalog) USING (content_id)
)
SELECT
    show_id,
    show_title,
    count(*) FILTER (is_raw) AS raw_plays,
    count(*) FILTER (NOT is_raw) AS clean_plays,
    coalesce(sum(micros) FILTER (is_raw), 0) / 1000000 AS raw_seconds,
    coalesce(sum(micros) FILTER (NOT is_raw), 0) / 1000000 AS clean_seconds
FROM (
    SELECT show_id, show_title, micros, true AS is_raw FROM plays
    UNION ALL
    SELECT show_id, show_title, micros, false FROM clean
)
GROUP BY show_id, show_title
HAVING raw_plays > clean_plays
