SELECT target, eid, event_dt, y_label, record_type, codes, odd_cells, n_static, static_checksum FROM case_control
