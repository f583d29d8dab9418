SELECT
    request_id,
    result_key,
    len(items)::INT AS served,
    CASE
        WHEN status <> 'ok' THEN status
        WHEN payload IS NULL THEN 'no_such_key'
        WHEN json_type(TRY_CAST(payload AS JSON)) IS DISTINCT FROM 'ARRAY' THEN 'not_a_list'
        WHEN size IS NULL THEN 'empty_list'
        WHEN item_limit < 0 THEN 'negative_limit'
        WHEN first_bad <= coalesce(nullif(item_limit, 0), 10) THEN 'bad_item'
        ELSE 'served'
    END AS reason,
    first_bad
FROM responses
JOIN curated_requests USING (request_id)
LEFT JOIN stored_payloads USING (result_key)
LEFT JOIN (
    SELECT result_key, count(*) AS size, min(position) FILTER (NOT is_item) AS first_bad
    FROM stored_items
    GROUP BY ALL
) USING (result_key)
