WITH onsets AS (
    SELECT eid, assigned.disease, later.disease AS later_disease, min(event_dt - diagnosis_event_dt) AS n_days
    FROM assigned JOIN valid_outcomes USING (eid) JOIN diseases AS later ON valid_outcomes.flags[later.class_id + 1] > 0
    WHERE event_dt > diagnosis_event_dt AND later.disease <> assigned.disease GROUP BY ALL
)
SELECT disease, later_disease, count(*) AS n_patients, count(*) / n_assigned AS share, median(n_days) AS median_days
FROM onsets JOIN (SELECT disease, count(*) AS n_assigned FROM assigned GROUP BY disease) USING (disease)
GROUP BY disease, later_disease, n_assigned
