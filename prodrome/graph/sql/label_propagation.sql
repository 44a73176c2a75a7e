WITH spreading AS (
    SELECT 0 AS step, eid, diagnosis_event_dt >= DATE '2019-01-01' AS held_out, target,
           CASE WHEN held_out THEN 1 / 7 ELSE (target = disease)::DOUBLE END AS score
    FROM cohort, targets
    UNION ALL
    SELECT step + 1, eid, held_out, target, CASE WHEN held_out THEN coalesce(avg(code_score), score) ELSE score END
    FROM spreading LEFT JOIN edges USING (eid)
    LEFT JOIN (SELECT code, target, avg(score) AS code_score FROM spreading JOIN edges USING (eid) GROUP BY ALL)
        USING (code, target)
    WHERE step < 10 GROUP BY step, eid, held_out, target, score
)
SELECT eid, target AS disease, score FROM spreading WHERE step = 10 AND held_out
