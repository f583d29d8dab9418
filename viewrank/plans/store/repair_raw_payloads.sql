SELECT
    result_key,
    position,
    element ->> '$.show_id' AS id,
    element ->> '$.show_title' AS title,
    'show' AS type,
    if(json_type(element, '$.viewers') LIKE '%BIGINT', element ->> '$.viewers', NULL)::BIGINT
        AS viewers,
    if(json_type(element, '$.sessions') LIKE '%BIGINT', element ->> '$.sessions', NULL)::BIGINT
        AS sessions,
    if(
        json_type(element, '$.duration_minutes') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        element ->> '$.duration_minutes',
        NULL
    )::DOUBLE AS duration_minutes
FROM stored_elements
QUALIFY bool_and(coalesce(
    json_type(element, '$.show_id') LIKE '%BIGINT'
        AND json_type(element, '$.show_title') = 'VARCHAR'
        AND NOT json_exists(element, '$.id'),
    false
)) OVER (PARTITION BY result_key)
