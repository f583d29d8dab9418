SELECT
    'recommender:popularity:curated:2024-01-08:2024-01-14:501' AS result_key,
    rank,
    show_id::VARCHAR AS id,
    show_title AS title,
    'show' AS type,
    viewers,
    sessions,
    duration_minutes,
    count(*) OVER () AS rows_count
FROM weekly_ranks
WHERE week_start = DATE '2024-01-08' AND market = '501' AND rank <= 10
