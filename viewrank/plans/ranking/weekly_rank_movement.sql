WITH chart AS (SELECT * FROM weekly_ranks WHERE rank <= 10),
earlier AS (
    SELECT * REPLACE (week_start + 7 AS week_start)
    FROM chart
    WHERE week_start + 7 IN (SELECT week_start FROM chart)
)
SELECT
    coalesce(chart.week_start, earlier.week_start) AS week_start,
    coalesce(chart.market, earlier.market) AS market,
    coalesce(chart.show_id, earlier.show_id) AS show_id,
    coalesce(chart.show_title, earlier.show_title) AS show_title,
    chart.rank,
    earlier.rank AS previous_rank,
    CASE
        WHEN earlier.rank IS NULL THEN 'entered'
        WHEN chart.rank IS NULL THEN 'left'
        WHEN chart.rank < earlier.rank THEN 'up'
        WHEN chart.rank > earlier.rank THEN 'down'
        ELSE 'same'
    END AS movement
FROM chart
FULL JOIN earlier
    ON chart.week_start = earlier.week_start
    AND chart.market = earlier.market
    AND chart.show_id IS NOT DISTINCT FROM earlier.show_id
    AND chart.show_title IS NOT DISTINCT FROM earlier.show_title
