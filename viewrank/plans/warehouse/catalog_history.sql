WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY content_id ORDER BY command_seq) AS step
    FROM catalog_commands
),
states AS (
    SELECT
        content_id,
        0::BIGINT AS step,
        coalesce(list(show_id) FILTER (original), []) AS shows
    FROM (
        SELECT content_id, show_id, true AS original FROM show_catalog
        UNION
        SELECT content_id, NULL, false FROM catalog_commands
    )
    WHERE content_id IS NOT NULL
    GROUP BY content_id
    UNION ALL
    SELECT
        steps.content_id,
        steps.step,
        CASE
            WHEN verb = 'insert' THEN list_append(shows, show_id)
            WHEN verb = 'update' AND len(shows) > 0 THEN [show_id]
            WHEN verb = 'delete' THEN []
            ELSE shows
        END
    FROM states JOIN steps ON steps.content_id = states.content_id AND steps.step = states.step + 1
),
runs AS (
    SELECT content_id, show_id, min(step) AS first_step, max(step) + 1 AS next_step
    FROM (
        SELECT *, step - row_number() OVER (PARTITION BY content_id, show_id ORDER BY step) AS run
        FROM (SELECT DISTINCT content_id, step, unnest(shows) AS show_id FROM states)
    )
    WHERE show_id IS NOT NULL
    GROUP BY content_id, show_id, run
),
spells AS (
    SELECT
        runs.content_id,
        runs.show_id,
        opening.command_seq AS from_seq,
        closing.command_seq AS to_seq,
        opening.issued_at AS valid_from,
        closing.issued_at AS valid_to
    FROM runs
    LEFT JOIN steps AS opening ON opening.content_id = runs.content_id AND opening.step = first_step
    LEFT JOIN steps AS closing ON closing.content_id = runs.content_id AND closing.step = next_step
)
SELECT spells.*, count(playback_start) AS plays, count(DISTINCT device_id) AS viewers
FROM spells
LEFT JOIN counted_rows
    ON counted_rows.content_id = spells.content_id
    AND playback_start >= coalesce(valid_from, '-infinity')
    AND playback_start < coalesce(valid_to, 'infinity')
GROUP BY ALL
