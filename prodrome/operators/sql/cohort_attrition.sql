WITH steps(step_no, step_name, n_patients) AS (
    SELECT 1, 'with_outcome', count(*) FROM index_rows
    UNION ALL SELECT 2, 'any_disease', count(*) FROM index_rows WHERE positive_count >= 1
    UNION ALL SELECT 3, 'single_disease', count(*) FROM assigned
    UNION ALL SELECT 4, 'with_visits', count(first_raw_event_dt) FROM assigned
    UNION ALL SELECT 5, 'seen_by_diagnosis', count(*) FROM assigned WHERE first_raw_event_dt <= diagnosis_event_dt
    UNION ALL SELECT 6, 'with_history', count(*) FROM cohort
)
SELECT *, coalesce(lag(n_patients) OVER (ORDER BY step_no) - n_patients, 0) AS n_excluded FROM steps
