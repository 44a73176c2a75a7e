SELECT batch_no, count(*) AS n_rows, count(*) FILTER (is_valid) AS n_valid,
       count(*) FILTER (is_valid AND eligible AND event_dt < diagnosis_event_dt) AS n_x_rows,
       count(*) FILTER (is_valid AND eligible AND event_dt = diagnosis_event_dt) AS n_y_rows,
       count(*) FILTER (is_valid AND event_dt < least(diagnosis_event_dt, first_raw_event_dt)) AS n_stale_rows
FROM visit_rows LEFT JOIN assigned USING (eid) WHERE source_table = 'new_visits' GROUP BY batch_no
