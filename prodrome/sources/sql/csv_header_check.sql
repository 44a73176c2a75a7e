WITH repeats AS (
    SELECT source_table, file_name, string_agg(name, ',' ORDER BY name) AS repeated_columns
    FROM (SELECT source_table, file_name, name FROM csv_names GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL
)
SELECT source_table, file_name, len(names)::INTEGER AS n_columns,
       coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
       coalesce(repeated_columns, '') AS repeated_columns,
       len([code FOR code IN leaking IF code IN names])::INTEGER AS n_target_codes, admitted
FROM csv_files LEFT JOIN repeats USING (source_table, file_name), study
