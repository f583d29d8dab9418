WITH wanted AS (
    SELECT
        store_key,
        kind,
        if(kind = 'hash', field_name, NULL) AS field_name,
        if(kind = 'list', list_index, NULL) AS list_index,
        entry_value,
        if(kind = 'zset', score, NULL) AS score
    FROM store_rows SEMI JOIN key_commands ON verb = 'get' AND key_text = store_key
)
SELECT
    store_key,
    kind,
    row_number() OVER (
        PARTITION BY store_key, kind
        ORDER BY field_name NULLS FIRST, list_index NULLS FIRST, score NULLS FIRST,
            entry_value NULLS FIRST
    ) AS position,
    field_name,
    entry_value,
    score
FROM (
    SELECT * FROM wanted WHERE kind IN ('hash', 'list', 'zset')
    UNION ALL
    SELECT DISTINCT * FROM wanted WHERE kind = 'set'
)
