WITH records AS (
    SELECT
        TRY_CAST(entry_value AS JSON) AS document,
        if(json_type(document, '$.status') = 'VARCHAR', document, NULL) AS record,
        if(
            json_type(record, '$.result.rows_count') LIKE '%BIGINT',
            record ->> '$.result.rows_count',
            NULL
        )::BIGINT AS rows_count
    FROM store_entries
    WHERE kind = 'string' AND starts_with(store_key, 'recommender:task-result:')
)
SELECT
    TRY_CAST(regexp_extract(record ->> '$.date_done', '^\d{4}-\d\d-\d\d') AS DATE) AS done_day,
    coalesce(record ->> '$.status', 'UNREADABLE') AS status,
    if(json_type(record, '$.result.exc_type') = 'VARCHAR', record ->> '$.result.exc_type', NULL)
        AS error_type,
    count(*) AS runs,
    coalesce(sum(rows_count), 0)::BIGINT AS rows_ranked,
    count(*) FILTER (rows_count = 0) AS empty_runs
FROM records
GROUP BY ALL
