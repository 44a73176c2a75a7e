SELECT target, eid, event_dt, (target = disease)::INTEGER AS y_label,
       CASE WHEN target <> disease THEN 'control' WHEN event_dt < diagnosis_event_dt THEN 'x_row' ELSE 'y_row' END
           AS record_type,
       codes, odd_cells
FROM visit_rows JOIN assigned USING (eid), targets
WHERE source_table = 'new_visits' AND is_valid AND (target <> disease OR (eligible AND event_dt <= diagnosis_event_dt))
