SELECT (row_number() OVER (ORDER BY eid, event_dt, codes))::INTEGER AS row_no,
       eid, event_dt, diagnosis_event_dt, first_raw_event_dt, record_type, disease, class_id, codes
FROM multiclass QUALIFY row_no <= 10
