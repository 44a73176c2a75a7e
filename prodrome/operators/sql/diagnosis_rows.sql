SELECT eid, event_dt, diagnosis_event_dt, record_type, codes FROM multiclass WHERE event_dt = diagnosis_event_dt
