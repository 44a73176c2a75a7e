SELECT eid,
       CASE WHEN earlier.disease IS NULL THEN 'inserted'
            WHEN later.disease IS NULL THEN 'deleted'
            WHEN earlier.disease <> later.disease OR earlier.diagnosis_event_dt <> later.diagnosis_event_dt
                 OR earlier.first_raw_event_dt <> later.first_raw_event_dt THEN 'updated'
            ELSE 'unchanged' END AS change_type,
       later.diagnosis_event_dt, later.disease, later.class_id, later.first_raw_event_dt, earlier.disease AS old_disease
FROM cohort AS earlier FULL JOIN (FROM combined_assigned WHERE eligible) AS later USING (eid)
