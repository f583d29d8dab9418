WITH jobs AS (
    SELECT
        *,
        '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?' AS bound_form,
        coalesce(nullif(dma_id, 0)::VARCHAR, 'global') AS market,
        'recommender:popularity:curated:' || string_split(start_date, ' ')[1] || ':'
            || string_split(end_date, ' ')[1] || ':' || market AS result_key
    FROM task_calls JOIN api_calls USING (call_id)
    WHERE status = 'pending' AND start_date SIMILAR TO bound_form AND end_date SIMILAR TO bound_form
),
audiences AS (
    SELECT result_key, call_id, item_count, show_id, show_title, count(DISTINCT device_id) AS viewers
    FROM jobs JOIN market_plays USING (market)
    WHERE playback_start BETWEEN TRY_CAST(start_date AS TIMESTAMP) AND TRY_CAST(end_date AS TIMESTAMP)
      AND loaded_at <= received_at
      AND item_count > 0
    GROUP BY ALL
)
SELECT result_key, call_id, list(show_id ORDER BY viewers DESC, show_id)[:item_count] AS show_ids
FROM audiences
GROUP BY result_key, call_id, item_count
QUALIFY call_id = max(call_id) OVER (PARTITION BY result_key)
