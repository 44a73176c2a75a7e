WITH members AS (
    SELECT target, eid, y_label, list_distinct(flatten(list(kept_codes))) AS had
    FROM case_control WHERE record_type <> 'y_row' GROUP BY target, eid, y_label
)
SELECT target, code,
       count(*) FILTER (y_label = 1 AND code IN had) AS cases_with,
       count(*) FILTER (y_label = 1 AND code NOT IN had) AS cases_without,
       count(*) FILTER (y_label = 0 AND code IN had) AS controls_with,
       count(*) FILTER (y_label = 0 AND code NOT IN had) AS controls_without,
       (cases_with + 5e-1) * (controls_without + 5e-1) / ((cases_without + 5e-1) * (controls_with + 5e-1)) AS odds_ratio
FROM (SELECT target, code FROM targets, indicator_columns, study WHERE code NOT IN leaking) LEFT JOIN members USING (target)
GROUP BY target, code
