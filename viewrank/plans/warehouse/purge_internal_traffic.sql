SELECT
    loaded_at::DATE AS loaded_day,
    count(*) AS rows_before,
    count(*) FILTER (internal) AS rows_deleted,
    count(*) FILTER (NOT internal) AS rows_after
FROM marked_log
GROUP BY ALL
