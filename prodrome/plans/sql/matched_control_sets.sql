WITH people AS (
    SELECT * FROM assigned LEFT JOIN (
        SELECT eid, max(value) FILTER (feature = 'f_31_0_0') AS sex, max(value) FILTER (feature = 'f_21022_0_0') AS age
        FROM population_cells GROUP BY eid) USING (eid)
), members AS (
    SELECT eid AS case_eid, 0 AS match_no, disease AS target, diagnosis_event_dt AS cutoff_dt, eid FROM cohort
    UNION ALL
    SELECT own.eid,
           row_number() OVER (PARTITION BY own.eid
                              ORDER BY abs(other.first_raw_event_dt - own.first_raw_event_dt), other.eid)::INTEGER AS place,
           own.disease, own.diagnosis_event_dt, other.eid
    FROM people AS own JOIN people AS other USING (sex, age)
    WHERE own.eligible AND other.disease <> own.disease
      AND other.first_raw_event_dt < own.diagnosis_event_dt AND other.diagnosis_event_dt > own.diagnosis_event_dt
    QUALIFY place <= 4
)
SELECT case_eid, match_no, target, cutoff_dt, eid, count(*) AS n_visits,
       coalesce(array_to_string(list_sort(list_distinct(flatten(list(kept_codes)))), ','), '') AS codes
FROM members JOIN valid_visits USING (eid)
WHERE event_dt < cutoff_dt
GROUP BY case_eid, match_no, target, cutoff_dt, eid
