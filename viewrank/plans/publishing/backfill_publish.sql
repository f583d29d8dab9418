SELECT
    result_key,
    CASE WHEN job_seq IS NULL THEN 'kept' WHEN payload IS NULL THEN 'added' ELSE 'replaced' END
        AS outcome,
    job_seq,
    show_ids
FROM winning_lists FULL JOIN stored_payloads USING (result_key)
