SELECT *
FROM (
    SELECT
        'repeated_row' AS problem,
        content_id AS subject_id,
        count(*) - count(DISTINCT (show_id, show_title)) AS amount
    FROM show_catalog GROUP BY content_id HAVING amount > 0
    UNION ALL
    SELECT 'several_shows', content_id, count(DISTINCT show_id) AS amount
    FROM show_catalog GROUP BY content_id HAVING amount > 1
    UNION ALL
    SELECT 'several_titles', show_id, count(DISTINCT [show_title]) AS amount
    FROM show_catalog GROUP BY show_id HAVING amount > 1
    UNION ALL
    SELECT 'unservable', content_id, count(*)
    FROM show_catalog WHERE show_id IS NULL OR show_title IS NULL GROUP BY content_id
)
WHERE subject_id IS NOT NULL
