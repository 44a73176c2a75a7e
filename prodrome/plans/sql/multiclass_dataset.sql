SELECT eid, event_dt, diagnosis_event_dt, first_raw_event_dt, record_type, disease, class_id,
       array_to_string(flags, ',') AS flags, codes, odd_cells, n_static, static_checksum
FROM multiclass
