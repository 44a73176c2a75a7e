SELECT target AS disease, count(DISTINCT eid) FILTER (y_label = 1) AS n_cases,
       count(DISTINCT eid) FILTER (y_label = 0) AS n_controls, count(eid) AS n_total_rows
FROM targets LEFT JOIN case_control USING (target) GROUP BY target
