WITH sized AS (SELECT eid, code, count(*) OVER (PARTITION BY code) AS n FROM edges),
links AS (
    SELECT a.code AS member, b.code AS linked FROM sized AS a JOIN sized AS b USING (eid) GROUP BY a.code, b.code, a.n, b.n
    HAVING count(*) * (SELECT count(*) FROM cohort) >= 2 * a.n * b.n AND 10 * count(*) >= a.n + b.n - count(*)
),
reach AS (
    SELECT code, code AS member FROM edges
    UNION
    SELECT code, linked FROM reach JOIN links USING (member)
)
SELECT code, min(member) AS community, count(*)::INTEGER AS community_size FROM reach GROUP BY code
