SELECT (SELECT count(*) FROM valid_outcomes) AS outcome_rows,
       (SELECT count(*) FROM index_rows) AS outcome_patients,
       (SELECT count(*) FROM visits) AS visit_rows_scanned,
       (SELECT count(*) FROM assigned) AS assigned_patients,
       (SELECT count(*) FROM cohort) AS eligible_patients,
       (SELECT count(*) FROM indicator_columns, study WHERE code IN leaking)::INTEGER AS columns_removed,
       (SELECT count(*) FROM (DESCRIBE visits), study WHERE upper(column_name) NOT IN leaking)::INTEGER AS columns_kept,
       count(DISTINCT eid) FILTER (record_type = 'x_row') AS x_patients,
       count(DISTINCT eid) FILTER (record_type = 'y_row') AS y_patients,
       count(*) FILTER (record_type = 'x_row') AS x_rows,
       count(*) FILTER (record_type = 'y_row') AS y_rows,
       count(*) AS output_rows
FROM multiclass
