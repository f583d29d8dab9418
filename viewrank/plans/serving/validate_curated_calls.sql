WITH fields AS (
    SELECT
        call_id,
        list(name ORDER BY name) FILTER (
            name IN ('start_date', 'end_date') AND kind <> 'VARCHAR'
            OR name IN ('dma_id', 'items') AND whole IS NULL
        ) AS offending,
        max(whole) FILTER (name = 'dma_id') AS market,
        max(whole) FILTER (name = 'items') AS length
    FROM call_members
    GROUP BY call_id
)
SELECT
    call_id,
    regexp_extract(url_path, '^/api/v1/recommend/([^/]+)$', 1) AS content_type,
    CASE
        WHEN members IS NULL THEN 'invalid_body'
        WHEN offending IS NOT NULL THEN 'invalid_fields'
        WHEN content_type <> 'curated' THEN 'unsupported_type'
        ELSE 'ok'
    END AS status,
    coalesce(offending, []) AS bad_fields,
    if(status = 'ok', members ->> '$.start_date', NULL) AS start_date,
    if(status = 'ok', members ->> '$.end_date', NULL) AS end_date,
    if(status = 'ok', market, NULL) AS dma_id,
    if(status = 'ok', if(json_exists(members, '$.items'), length, 10), NULL) AS item_limit
FROM call_bodies LEFT JOIN fields USING (call_id)
WHERE content_type <> ''
