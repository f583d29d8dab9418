SELECT
    command_id,
    key_text,
    if(entries_removed > 0, 'deleted', 'not_found') AS status,
    entries_removed
FROM (
    SELECT
        *,
        if(command_id = min(command_id) OVER (PARTITION BY key_text), coalesce(size, 0), 0)
            AS entries_removed
    FROM key_commands
    LEFT JOIN (SELECT store_key, count(*) AS size FROM store_rows GROUP BY ALL)
        ON key_text = store_key
    WHERE verb = 'delete'
)
