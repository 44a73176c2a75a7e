SELECT eid, event_dt, 'x_row' AS record_type FROM history
UNION ALL
SELECT eid, event_dt, 'y_row' FROM assigned_visits WHERE eligible AND event_dt = diagnosis_event_dt
