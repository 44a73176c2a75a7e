WITH own AS (
    SELECT eid, feature, value AS own_value
    FROM (SELECT eid, feature FROM cohort, visit_features) LEFT JOIN population_cells USING (eid, feature)
),
code_values AS (SELECT code, feature, avg(own_value) AS code_value FROM edges JOIN own USING (eid) GROUP BY ALL)
SELECT eid, feature, own_value, avg(code_value) AS neighbour_mean
FROM own LEFT JOIN edges USING (eid) LEFT JOIN code_values USING (code, feature) GROUP BY ALL
