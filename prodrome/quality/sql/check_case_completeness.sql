SELECT eid, cohort.disease,
       count(*) FILTER (record_type = 'x_row') AS n_x, count(*) FILTER (record_type = 'y_row') AS n_y,
       CASE WHEN n_x = 0 THEN 'no_x_row' WHEN n_y = 0 THEN 'no_y_row' ELSE 'several_y_rows' END AS status
FROM cohort LEFT JOIN multiclass USING (eid) GROUP BY eid, cohort.disease HAVING n_x = 0 OR n_y <> 1
