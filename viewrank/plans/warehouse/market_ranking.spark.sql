-- A ranking as a Spark SQL script: two views define the plays, and the last statement ranks them.

CREATE OR REPLACE TEMPORARY VIEW outside_play_events AS
SELECT log.*
FROM playback_log AS log
LEFT ANTI JOIN excluded_ips ON device_ip = ip_address
WHERE event_type_id = 1000;

-- Repeated catalogue rows weigh a play's seconds instead of multiplying its rows.
CREATE OR REPLACE TEMPORARY VIEW show_plays AS
SELECT *, try_cast(playback_seconds AS DECIMAL(32, 6)) * copies AS seconds
FROM outside_play_events
JOIN (SELECT content_id, show_id, show_title, count(*) AS copies FROM show_catalog GROUP BY ALL)
USING (content_id);

WITH totals AS (
    SELECT
        show_title,
        show_id,
        count(DISTINCT device_id) AS viewers,
        count(DISTINCT session_id) AS sessions,
        sum(seconds) AS seconds
    FROM show_plays
    WHERE playback_start >= CAST(:period_start AS TIMESTAMP_NTZ)
      AND playback_start <= CAST(:period_end AS TIMESTAMP_NTZ)
      AND (:dma_id = 0 OR dma_id = :dma_id)
    GROUP BY ALL
),
ranked AS (
    SELECT
        * EXCEPT (seconds),
        ((seconds + if(seconds < 0, -3, 3)) DIV 6) / 10 AS duration_minutes,
        row_number() OVER (ORDER BY viewers DESC, show_id NULLS LAST, show_title NULLS LAST) AS rank
    FROM totals
)
SELECT * FROM ranked WHERE rank <= :length;
