SELECT eid, event_dt AS diagnosis_event_dt, disease, class_id FROM index_rows WHERE positive_count = 1
