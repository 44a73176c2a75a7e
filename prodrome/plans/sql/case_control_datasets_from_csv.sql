WITH written AS (
    SELECT target, eid, target = disease AS is_case, n_codes, n_static
    FROM csv_assigned_visits
    JOIN (SELECT source_table, file_name, line_no,
                 count(*) FILTER (is_feature AND is_indicator AND number = 1) AS n_codes,
                 count(cell) FILTER (is_static) AS n_static
          FROM csv_cells GROUP BY ALL) USING (source_table, file_name, line_no)
    JOIN targets ON target <> disease OR is_case_row
)
SELECT target AS disease, count(DISTINCT eid) FILTER (is_case) AS n_cases,
       count(DISTINCT eid) FILTER (NOT is_case) AS n_controls, count(eid) AS n_total_rows,
       coalesce(sum(n_codes), 0)::BIGINT AS n_codes_set, coalesce(sum(n_static), 0)::BIGINT AS n_static_cells
FROM targets LEFT JOIN written USING (target) GROUP BY target
