SELECT
    result_key,
    TRY_CAST(split_part(result_key, ':', 4) AS DATE) AS period_start,
    TRY_CAST(split_part(result_key, ':', 5) AS DATE) AS period_end,
    split_part(result_key, ':', 6) AS market,
    strlen(payload) AS payload_bytes
FROM stored_payloads
ANTI JOIN (SELECT * FROM keyed_requests WHERE requested_at >= '2024-01-15') USING (result_key)
WHERE result_key SIMILAR TO 'recommender:popularity:curated:(\d{4}-\d\d-\d\d:){2}(global|-?\d+)'
  AND period_start IS NOT NULL
  AND period_end < DATE '2024-01-15'
