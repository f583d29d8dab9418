SELECT
    device_ip,
    count(DISTINCT device_id) AS devices,
    count(DISTINCT device_id) FILTER (in_house) AS internal_devices,
    internal_devices / devices AS internal_share,
    count(*) AS log_rows
FROM (
    SELECT *, bool_or(internal) OVER (PARTITION BY device_id) AS in_house
    FROM marked_log
    WHERE device_id IS NOT NULL AND device_ip IS NOT NULL
)
WHERE NOT internal
GROUP BY device_ip
HAVING internal_devices >= 2 AND 2 * internal_devices >= devices
