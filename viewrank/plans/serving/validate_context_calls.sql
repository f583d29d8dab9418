WITH typed AS (
    SELECT
        *,
        CASE
            WHEN lower(text) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
            WHEN lower(text) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false
            WHEN kind = 'DOUBLE' AND whole IN (0, 1) THEN whole = 1
        END AS flag,
        CASE WHEN kind = 'DOUBLE' OR text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)'
            THEN TRY_CAST(text AS DOUBLE) END AS number
    FROM call_members
),
fields AS (
    SELECT
        call_id,
        list(name) FILTER (
            name IN ('latitude', 'longitude') AND number IS NULL
            OR name IN ('dmaid', 'clientplatformid') AND whole IS NULL
        ) AS mistyped,
        max(text) FILTER (name = 'deviceidentifier' AND kind = 'VARCHAR') AS device,
        max(flag) FILTER (name = 'islocalized') AS localized,
        max(number) FILTER (name = 'latitude') AS north,
        max(number) FILTER (name = 'longitude') AS east,
        max(whole) FILTER (name = 'dmaid') AS market,
        max(whole) FILTER (name = 'clientplatformid') AS platform
    FROM typed
    GROUP BY call_id
),
checked AS (
    SELECT
        *,
        list_sort(
            coalesce(mistyped, [])
            || if(device IS NULL, ['deviceidentifier'], [])
            || if(localized IS NULL, ['islocalized'], [])
        ) AS offending,
        len(offending) = 0 AS passed
    FROM call_bodies LEFT JOIN fields USING (call_id)
    WHERE url_path = '/api/v1/recommend'
)
SELECT
    call_id,
    CASE WHEN members IS NULL THEN 'invalid_body' WHEN passed THEN 'missing_type'
        ELSE 'invalid_fields' END AS status,
    if(members IS NULL, [], offending) AS bad_fields,
    if(passed, device, NULL) AS device_id,
    if(passed, localized, NULL) AS is_localized,
    if(passed, north, NULL) AS latitude,
    if(passed, east, NULL) AS longitude,
    if(passed, market, NULL) AS dma_id,
    if(passed, platform, NULL) AS platform_id
FROM checked
