SELECT target, eid, event_dt, y_label, record_type FROM case_control WHERE y_label = 0
