SELECT
    job_seq,
    run_id,
    if(valid, 'success', 'failed') AS status,
    struct_pack(start_date, end_date, dma_id, item_count) AS args,
    if(valid, coalesce(listed, 0), NULL) AS rows_count,
    if(valid, result_key, NULL) AS result_key
FROM checked_jobs
LEFT JOIN (SELECT job_seq, count(*) AS listed FROM job_ranks GROUP BY ALL) USING (job_seq)
