WITH RECURSIVE baskets AS (
    SELECT market, list(DISTINCT show_id) AS shows FROM market_views GROUP BY market, device_id
),
lineups(market, pick, show_id, new_viewers, reach, picked) AS (
    SELECT DISTINCT market, 0, NULL::BIGINT, 0::BIGINT, 0::BIGINT, []::BIGINT[] FROM baskets
    UNION ALL
    SELECT market, pick + 1, candidate, count(*), reach + count(*), list_append(picked, candidate)
    FROM (
        SELECT market, pick, reach, picked, unnest(shows) AS candidate
        FROM lineups JOIN baskets USING (market)
        WHERE pick < 10 AND NOT list_has_any(shows, picked)
    )
    GROUP BY market, pick, reach, picked, candidate
    QUALIFY row_number() OVER (PARTITION BY market ORDER BY count(*) DESC, candidate) = 1
)
SELECT * EXCLUDE (picked) FROM lineups WHERE pick > 0
