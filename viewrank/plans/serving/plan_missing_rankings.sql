SELECT
    result_key,
    row_number() OVER (ORDER BY count(*) DESC, result_key) AS priority,
    key_start || ' 00:00:00' AS start_date,
    key_end || ' 23:59:59' AS end_date,
    nullif(max(dma_id), 0) AS dma_id,
    greatest(max(item_limit), 10) AS item_count,
    count(*) AS requests
FROM keyed_requests ANTI JOIN stored_payloads USING (result_key)
WHERE key_start SIMILAR TO '\d{4}-\d\d-\d\d'
  AND key_end SIMILAR TO '\d{4}-\d\d-\d\d'
  AND TRY_CAST(key_start AS DATE) <= TRY_CAST(key_end AS DATE)
GROUP BY result_key, key_start, key_end
