WITH dated AS (
    SELECT *, count(*) FILTER (is_valid) OVER (PARTITION BY source_table, eid) AS patient_rows
    FROM (SELECT source_table, eid, event_dt, is_valid FROM outcome_rows
          UNION ALL SELECT source_table, eid, event_dt, is_valid FROM visit_rows)
)
SELECT source_table, count(is_valid) AS n_rows,
       count(is_valid) FILTER (coalesce(eid, '') = '') AS n_no_eid,
       count(*) FILTER (eid <> '' AND event_dt IS NULL) AS n_bad_date,
       count(*) FILTER (is_valid) AS n_valid,
       count(DISTINCT eid) FILTER (is_valid) AS n_patients,
       count(DISTINCT (eid, event_dt)) FILTER (is_valid) AS n_patient_days,
       min(event_dt) FILTER (is_valid) AS first_dt, max(event_dt) FILTER (is_valid) AS last_dt,
       coalesce(max(patient_rows), 0) AS max_patient_rows
FROM (SELECT unnest(['outcomes', 'new_outcomes', 'visits', 'new_visits']) AS source_table)
LEFT JOIN dated USING (source_table) GROUP BY source_table
