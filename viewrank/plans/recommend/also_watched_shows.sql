WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY show_id) AS size
    FROM (SELECT DISTINCT show_id, device_id FROM views)
),
pairs AS (
    SELECT
        a.show_id,
        b.show_id AS other_show_id,
        count(*) AS shared_viewers,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM audience AS a JOIN audience AS b USING (device_id)
    WHERE a.show_id <> b.show_id
    GROUP BY a.show_id, b.show_id, a.size, b.size
    HAVING count(*) >= 2
)
SELECT
    show_id,
    row_number() OVER (PARTITION BY show_id ORDER BY jaccard DESC, other_show_id)::INT AS rank,
    * EXCLUDE (show_id)
FROM pairs
QUALIFY rank <= 10
