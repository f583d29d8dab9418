SELECT
    result_key,
    count(*) AS jobs,
    count(DISTINCT (start_date, end_date, item_count)) AS variants,
    max(job_seq) AS last_job_seq,
    arg_max_null(item_count, job_seq) AS last_item_count,
    max(item_count) AS max_item_count,
    coalesce(last_item_count < max_item_count, false) AS last_is_shorter
FROM checked_jobs
WHERE start_date IS NOT NULL AND end_date IS NOT NULL
GROUP BY result_key
HAVING variants >= 2
