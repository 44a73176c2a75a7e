WITH flagged_days AS (
    SELECT DISTINCT diseases.disease, eid, event_dt, true AS flagged
    FROM valid_outcomes JOIN diseases ON flags[diseases.class_id + 1] > 0
),
visit_days AS (
    SELECT disease, eid, event_dt, bool_or(list_has_any(all_codes, target_codes)) AS coded
    FROM valid_visits, diseases GROUP BY ALL
)
SELECT disease, count(*) FILTER (flagged AND coded) AS n_both,
       count(*) FILTER (flagged AND NOT coded) AS n_flagged_uncoded,
       count(*) FILTER (flagged AND coded IS NULL) AS n_flagged_no_visit,
       count(*) FILTER (coded AND flagged IS NULL) AS n_coded_only
FROM diseases LEFT JOIN (FROM flagged_days FULL JOIN visit_days USING (disease, eid, event_dt)) USING (disease)
GROUP BY disease
