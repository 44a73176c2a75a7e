SELECT eid, event_dt, diagnosis_event_dt, first_raw_event_dt,
       CASE WHEN event_dt < diagnosis_event_dt THEN 'x_row' ELSE 'y_row' END AS record_type, disease, class_id,
       array_to_string(flags, ',') AS flags, codes, odd_cells, n_static, static_checksum
FROM combined_visits WHERE eligible AND event_dt <= diagnosis_event_dt
