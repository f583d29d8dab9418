SELECT
    result_key,
    CASE
        WHEN document IS NULL THEN 'malformed'
        WHEN json_type(document) <> 'ARRAY' THEN 'not_array'
        WHEN size IS NULL THEN 'empty'
        WHEN first_bad <= 10 THEN 'bad_item'
        WHEN first_bad > 10 THEN 'bad_tail'
        ELSE 'ok'
    END AS verdict,
    if(json_type(document) = 'ARRAY', coalesce(size, 0), NULL)::INT AS elements,
    first_bad
FROM (SELECT result_key, TRY_CAST(payload AS JSON) AS document FROM stored_payloads)
LEFT JOIN (
    SELECT result_key, count(*) AS size, min(position) FILTER (NOT is_item) AS first_bad
    FROM stored_items
    GROUP BY ALL
) USING (result_key)
