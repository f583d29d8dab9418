SELECT
    request_id,
    count(playback_start) AS plays,
    min(playback_start) AS first_start,
    first(content_id ORDER BY playback_start, content_id) AS content_id
FROM context_requests AS request
LEFT JOIN counted_rows AS play
    ON play.device_id = request.device_id
    AND playback_start BETWEEN requested_at AND requested_at + INTERVAL 30 MINUTE
GROUP BY request_id
