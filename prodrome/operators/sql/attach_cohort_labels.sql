SELECT eid, event_dt, codes, diagnosis_event_dt, disease, class_id, first_raw_event_dt
FROM valid_visits JOIN cohort USING (eid)
