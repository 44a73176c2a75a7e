SELECT feature, count(value) AS n_values, count(eid) - count(value) AS n_missing,
       count(*) FILTER (value IN (-1, -3, -7, -10)) AS n_answer_codes,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS std_value
FROM population_features LEFT JOIN population_cells USING (feature) GROUP BY feature
