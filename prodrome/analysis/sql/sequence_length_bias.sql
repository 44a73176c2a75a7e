WITH lengths AS (SELECT target, eid, y_label, count(*) AS n FROM case_control WHERE record_type <> 'y_row' GROUP BY ALL),
pairs AS (
    SELECT target, avg((sign(controls.n - cases.n) + 1) / 2) AS shorter_share
    FROM lengths AS cases JOIN lengths AS controls USING (target)
    WHERE cases.y_label = 1 AND controls.y_label = 0 GROUP BY target
)
SELECT target, count(*) FILTER (y_label = 1) AS n_cases, count(*) FILTER (y_label = 0) AS n_controls,
       median(n) FILTER (y_label = 1) AS case_median, median(n) FILTER (y_label = 0) AS control_median, shorter_share
FROM targets LEFT JOIN lengths USING (target) LEFT JOIN pairs USING (target) GROUP BY target, shorter_share
