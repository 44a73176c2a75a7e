WITH sized AS (SELECT eid, code, count(*) OVER (PARTITION BY code) AS n FROM edges),
same_visit AS (
    SELECT code_a, code_b, count(*) AS n_same_visit
    FROM (SELECT code_a, unnest(kept_codes) AS code_b FROM (SELECT kept_codes, unnest(kept_codes) AS code_a FROM history))
    GROUP BY ALL
)
SELECT code_a, code_b, n_patients, coalesce(n_same_visit, 0) AS n_same_visit,
       n_patients / (n_a + n_b - n_patients) AS jaccard, n_patients * (SELECT count(*) FROM cohort) / (n_a * n_b) AS lift
FROM (SELECT a.code AS code_a, b.code AS code_b, a.n AS n_a, b.n AS n_b, count(*) AS n_patients
      FROM sized AS a JOIN sized AS b ON a.eid = b.eid AND a.code < b.code GROUP BY ALL)
LEFT JOIN same_visit USING (code_a, code_b)
