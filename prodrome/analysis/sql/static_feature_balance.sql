WITH measured AS (
    SELECT target, feature, if(y_label = 1, value, NULL) AS of_case, if(y_label = 0, value, NULL) AS of_control
    FROM (SELECT DISTINCT target, eid, y_label FROM case_control) JOIN population_cells USING (eid)
)
SELECT target, feature, count(of_case) AS n_cases, count(of_control) AS n_controls,
       avg(of_case) AS case_mean, avg(of_control) AS control_mean,
       CASE WHEN min(of_case) < max(of_case) OR min(of_control) < max(of_control)
            THEN (case_mean - control_mean) / sqrt((var_samp(of_case) + var_samp(of_control)) / 2) END AS std_difference
FROM (FROM targets, population_features) LEFT JOIN measured USING (target, feature) GROUP BY target, feature
