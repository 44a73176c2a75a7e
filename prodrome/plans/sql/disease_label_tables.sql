SELECT target, eid, event_dt, (target = disease)::INTEGER AS y_label FROM index_rows, targets WHERE positive_count = 1
