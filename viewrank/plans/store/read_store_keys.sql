SELECT
    store_key,
    coalesce(kind, 'none') AS kind,
    max(entry_value) FILTER (kind = 'string') AS text_value,
    list(
        struct_pack(field_name, entry_value)
        ORDER BY field_name NULLS FIRST, entry_value NULLS FIRST
    ) FILTER (kind = 'hash') AS hash_fields,
    coalesce(
        list(entry_value ORDER BY list_index NULLS FIRST, entry_value NULLS FIRST)
            FILTER (kind = 'list'),
        list(DISTINCT entry_value ORDER BY entry_value NULLS FIRST) FILTER (kind = 'set')
    ) AS members,
    list(
        {'member': entry_value, 'score': score} ORDER BY score NULLS FIRST, entry_value NULLS FIRST
    ) FILTER (kind = 'zset') AS scored_members
FROM (
    SELECT DISTINCT key_text AS store_key
    FROM key_commands
    WHERE verb = 'get' AND key_text IS NOT NULL
)
LEFT JOIN (
    SELECT * FROM store_rows QUALIFY kind = min(kind) OVER (PARTITION BY store_key)
) AS stored USING (store_key)
GROUP BY store_key, stored.kind
