SELECT eid, event_dt AS diagnosis_event_dt, disease, class_id, row_seq FROM index_rows WHERE positive_count = 1
