WITH weights AS (
    SELECT week_start, count(DISTINCT device_id) AS weight FROM views GROUP BY week_start, show_id
),
ordered AS (
    SELECT
        *,
        row_number() OVER largest_first AS place,
        sum(weight) OVER largest_first AS reached,
        count(*) OVER (PARTITION BY week_start) AS shows,
        sum(weight) OVER (PARTITION BY week_start) AS total
    FROM weights
    WINDOW largest_first AS (PARTITION BY week_start ORDER BY weight DESC ROWS UNBOUNDED PRECEDING)
)
SELECT
    week_start,
    shows,
    shows / (SELECT count(DISTINCT show_id) FROM show_catalog) AS catalog_share,
    sum(weight) FILTER (place <= 10) / total AS top_ten_share,
    min(place) FILTER (5 * reached >= 4 * total) AS shows_for_80,
    sum((shows + 1 - 2 * place) * weight) / (shows * total) AS gini
FROM ordered
GROUP BY week_start, shows, total
