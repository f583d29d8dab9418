WITH members AS (
    SELECT show_id, device_id, min(week_start) AS cohort_week FROM views GROUP BY ALL
),
cohorts AS (SELECT show_id, cohort_week, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT
    show_id,
    cohort_week,
    ((week_start - cohort_week) // 7)::INT AS weeks_later,
    cohort_size,
    count(DISTINCT device_id) AS returning_viewers,
    returning_viewers / cohort_size AS retention
FROM views JOIN members USING (show_id, device_id) JOIN cohorts USING (show_id, cohort_week)
GROUP BY show_id, cohort_week, weeks_later, cohort_size
