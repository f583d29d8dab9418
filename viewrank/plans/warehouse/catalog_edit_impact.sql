SELECT
    show_id,
    count(DISTINCT device_id) FILTER (NOT edited) AS viewers_before,
    count(DISTINCT device_id) FILTER (edited) AS viewers_after
FROM counted_rows
JOIN (
    SELECT content_id, show_id, false AS edited FROM show_catalog
    UNION ALL
    SELECT content_id, show_id, true FROM edited_catalog
) USING (content_id)
WHERE show_id IS NOT NULL
GROUP BY show_id
HAVING viewers_before <> viewers_after
