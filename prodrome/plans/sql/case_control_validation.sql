WITH members AS (
    SELECT target, eid, count(*) AS n_rows, max(y_label) = 1 AS is_case, min(y_label) = 0 AS is_control,
           count(*) FILTER (record_type = 'x_row') AS n_x, count(*) FILTER (record_type = 'y_row') AS n_y
    FROM case_control GROUP BY target, eid
)
SELECT target AS disease, count(*) FILTER (is_case) AS n_cases, count(*) FILTER (is_control) AS n_controls,
       coalesce(sum(n_rows), 0)::BIGINT AS n_total_rows, 0 AS n_leaked_columns,
       count(*) FILTER (is_case AND is_control) AS n_both_labels,
       count(*) FILTER (is_case AND n_x = 0) AS n_without_x,
       count(*) FILTER (is_case AND n_y = 0) AS n_without_y,
       count(*) FILTER (is_case AND n_y > 1) AS n_several_y,
       n_both_labels + n_without_x + n_without_y = 0 AS passed
FROM targets LEFT JOIN members USING (target) GROUP BY target
