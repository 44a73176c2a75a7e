SELECT eid, event_dt, count(*) AS n_rows, count(DISTINCT flags) AS n_variants,
       arg_min(verdict, row_seq) AS chosen, count(DISTINCT verdict) > 1 AS order_matters
FROM (SELECT *, if(positive_count = 1, disease, 'unassigned') AS verdict
      FROM valid_outcomes QUALIFY event_dt = min(event_dt) OVER (PARTITION BY eid))
GROUP BY eid, event_dt HAVING n_variants > 1
