SELECT eid, diagnosis_event_dt, disease, class_id, first_raw_event_dt, flag_columns.* FROM cohort
