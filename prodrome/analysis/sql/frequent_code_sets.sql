WITH sizes AS (SELECT disease, count(*) AS n_eligible FROM cohort GROUP BY disease),
holders AS (
    SELECT disease, n_eligible, eid, [code] AS members FROM edges JOIN sizes USING (disease)
    UNION ALL
    SELECT disease, n_eligible, eid, list_append(members, code) AS grown
    FROM holders JOIN edges USING (disease, eid) WHERE len(members) < 4 AND code > members[-1]
    QUALIFY count(*) OVER (PARTITION BY disease, grown) * 20 >= greatest(80, n_eligible)
)
SELECT disease, array_to_string(members, ',') AS code_set, len(members)::INTEGER AS set_size,
       count(*) AS n_patients, count(*) / n_eligible AS support
FROM holders WHERE len(members) > 1 GROUP BY disease, members, n_eligible
