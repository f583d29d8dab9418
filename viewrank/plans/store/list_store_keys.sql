-- DuckDB's GLOB counts bytes, so patterns are rewritten token by token as regular expressions.
WITH searches AS (
    SELECT
        min(command_id) AS search_id,
        key_limit,
        regexp_extract_all(coalesce(nullif(key_text, ''), '*'), '(?s)\[(?:\\.|[^\\\]])+\]|\\.|.')
            AS tokens
    FROM key_commands
    WHERE verb = 'list' AND coalesce(key_limit, 1) BETWEEN 1 AND 10000
    GROUP BY key_text, key_limit
),
compiled AS (
    SELECT
        *,
        array_to_string(list_transform(tokens, lambda token: CASE
            WHEN token = '*' THEN '.*'
            WHEN token = '?' THEN '.'
            WHEN token LIKE '[%]' THEN token
            ELSE regexp_escape(token[-1])
        END), '') AS regex
    FROM searches
)
SELECT
    search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY store_key) AS position,
    store_key
FROM compiled
JOIN (SELECT DISTINCT store_key FROM store_rows) ON regexp_full_match(store_key, regex, 's')
QUALIFY key_limit IS NULL OR position <= key_limit
