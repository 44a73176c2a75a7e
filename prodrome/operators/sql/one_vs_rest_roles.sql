SELECT target, eid,
       CASE WHEN target <> disease THEN 'control' WHEN eligible THEN 'case' ELSE 'left_out' END AS role,
       coalesce(n_rows, 0) AS n_rows
FROM (FROM assigned, targets)
LEFT JOIN (SELECT target, eid, count(*) AS n_rows FROM case_control GROUP BY ALL) USING (target, eid)
