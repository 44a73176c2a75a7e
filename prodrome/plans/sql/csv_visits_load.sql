SELECT file_name, line_no, eid, event_dt,
       coalesce(string_agg(name, ',' ORDER BY name) FILTER (is_indicator AND number = 1), '') AS codes,
       (count(*) FILTER (is_indicator AND cell IS NULL))::INTEGER AS n_null_indicators,
       (count(number) FILTER (is_static))::INTEGER AS n_static,
       max(number) FILTER (is_static) AS static_max
FROM csv_rows JOIN csv_cells USING (source_table, file_name, line_no)
WHERE source_table = 'visit_csv' GROUP BY ALL
