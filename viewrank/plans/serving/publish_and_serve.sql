SELECT request_id, result_key, coalesce(show_ids, []) AS show_ids
FROM keyed_requests
LEFT JOIN (
    SELECT request_id, list(show_id ORDER BY rank) AS show_ids
    FROM keyed_requests JOIN weekly_ranks USING (market)
    WHERE key_start = week_start::VARCHAR
      AND key_end = (week_start + 6)::VARCHAR
      AND rank <= 10
      AND rank <= wanted
    GROUP BY request_id
    HAVING bool_and(show_id IS NOT NULL AND show_title IS NOT NULL)
) USING (request_id)
