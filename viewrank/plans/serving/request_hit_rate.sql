SELECT
    requested_at::DATE AS request_day,
    market,
    count(*) AS requests,
    count(payload) AS hits,
    count(payload) / count(*) AS hit_rate,
    count(DISTINCT result_key) FILTER (payload IS NULL) AS missed_keys
FROM keyed_requests LEFT JOIN stored_payloads USING (result_key)
GROUP BY ALL
