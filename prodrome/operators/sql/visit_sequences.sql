SELECT target, eid, row_number() OVER (PARTITION BY target, eid ORDER BY event_dt, codes) AS seq_no,
       y_label, event_dt, codes, count(*) OVER (PARTITION BY target, eid) AS seq_length
FROM case_control WHERE record_type <> 'y_row'
