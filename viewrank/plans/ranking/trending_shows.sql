WITH daily AS (
    SELECT play_day, show_id, count(DISTINCT device_id) AS viewers FROM views GROUP BY ALL
),
compared AS (
    SELECT
        *,
        (
            SELECT coalesce(sum(viewers), 0)::BIGINT
            FROM daily AS earlier
            WHERE earlier.show_id = daily.show_id
              AND daily.play_day - earlier.play_day BETWEEN 1 AND 7
        ) AS prior_viewers
    FROM daily
),
grown AS (SELECT *, (7 * viewers + 35) / (prior_viewers + 35) AS growth FROM compared)
SELECT
    play_day,
    row_number() OVER (PARTITION BY play_day ORDER BY growth DESC, show_id)::INT AS rank,
    * EXCLUDE (play_day)
FROM grown
WHERE viewers >= 2 AND growth > 1
QUALIFY rank <= 10
