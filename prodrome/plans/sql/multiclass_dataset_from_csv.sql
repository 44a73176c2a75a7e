SELECT eid, event_dt, diagnosis_event_dt, first_raw_event_dt,
       CASE WHEN event_dt < diagnosis_event_dt THEN 'x_row' ELSE 'y_row' END AS record_type,
       disease, class_id, codes, n_features, n_filled
FROM csv_assigned_visits
JOIN (SELECT source_table, file_name, line_no,
             coalesce(string_agg(name, ',' ORDER BY name) FILTER (is_feature AND is_indicator AND number = 1), '') AS codes,
             (count(*) FILTER (is_feature))::INTEGER AS n_features,
             (count(cell) FILTER (is_feature))::INTEGER AS n_filled
      FROM csv_cells GROUP BY ALL) USING (source_table, file_name, line_no)
WHERE is_case_row
