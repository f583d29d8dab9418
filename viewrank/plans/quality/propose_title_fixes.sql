WITH usual AS (
    SELECT show_id, first(show_title ORDER BY uses DESC, show_title) AS usual_title
    FROM (SELECT show_id, show_title, count(*) AS uses FROM edited_catalog GROUP BY ALL)
    WHERE show_title <> ''
    GROUP BY show_id
),
fixes AS (
    SELECT DISTINCT content_id, show_id, usual_title AS show_title, item_type
    FROM edited_catalog JOIN usual USING (show_id)
    WHERE edited_catalog.show_title IS DISTINCT FROM usual_title
      AND content_id IN (
          SELECT content_id FROM edited_catalog
          GROUP BY content_id HAVING count(DISTINCT (show_id, item_type)) = 1
      )
)
SELECT
    (SELECT coalesce(max(command_seq), 0) FROM catalog_commands)
        + row_number() OVER (ORDER BY content_id) AS command_seq,
    *
FROM fixes
