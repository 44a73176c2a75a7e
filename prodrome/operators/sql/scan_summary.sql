SELECT (SELECT count(*) FROM visits) AS visit_rows_scanned,
       (SELECT count(*) FROM multiclass) AS output_rows,
       (count(*) FILTER (upper(column_name) IN leaking))::INTEGER AS columns_removed,
       (count(*) FILTER (upper(column_name) NOT IN leaking))::INTEGER AS columns_kept
FROM (DESCRIBE visits), study
