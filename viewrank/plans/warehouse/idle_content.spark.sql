-- Per show, how much of its content nobody outside the house played in a period.

CREATE OR REPLACE TEMPORARY VIEW outside_plays AS
SELECT content_id, device_id, playback_start
FROM playback_log LEFT ANTI JOIN excluded_ips ON device_ip = ip_address
WHERE event_type_id = 1000;

WITH watched AS (
    SELECT content_id, device_id, max(playback_start) AS last_play
    FROM outside_plays
    WHERE playback_start BETWEEN CAST(:start AS TIMESTAMP_NTZ) AND CAST(:end AS TIMESTAMP_NTZ)
    GROUP BY content_id, device_id
)
SELECT
    show_id,
    count(DISTINCT content_id) AS contents,
    count(content_id) FILTER (WHERE last_play IS NULL) AS idle_contents,
    count(DISTINCT device_id) AS viewers,
    max(last_play) AS last_play
FROM (SELECT DISTINCT content_id, show_id FROM show_catalog WHERE show_id IS NOT NULL)
LEFT JOIN watched USING (content_id)
GROUP BY show_id;
