WITH arcs AS (
    SELECT node, neighbour, 1 / count(*) OVER (PARTITION BY node) AS share
    FROM (SELECT 'patient ' || eid AS node, code AS neighbour FROM edges UNION ALL SELECT code, 'patient ' || eid FROM edges)
),
starts AS (
    SELECT disease, 'patient ' || eid AS node, 1 / count(*) OVER (PARTITION BY disease) AS mass
    FROM (SELECT DISTINCT disease, eid FROM edges)
),
walk AS (
    SELECT 0 AS step, disease, node, mass FROM starts
    UNION ALL
    SELECT step + 1, disease, node, sum(mass)
    FROM (SELECT step, disease, neighbour AS node, 0.85 * mass * share AS mass FROM walk JOIN arcs USING (node)
          UNION ALL
          SELECT step, disease, node, 0.15 * mass FROM starts, (SELECT DISTINCT step FROM walk))
    WHERE step < 20 GROUP BY step, disease, node
)
SELECT disease, code, coalesce(mass, 0) AS score
FROM (FROM (SELECT DISTINCT disease FROM edges), (SELECT DISTINCT code FROM edges))
LEFT JOIN (SELECT disease, node AS code, mass FROM walk WHERE step = 20) USING (disease, code)
