WITH people AS (SELECT population_id AS eid FROM population WHERE population_id <> ''),
seen AS (SELECT DISTINCT source_table, eid, eid IN (FROM people) AS is_known FROM raw_visits WHERE eid <> ''),
sizes AS (
    SELECT source_table, count(eid) AS n_visit_patients, (SELECT count(*) FROM people) AS n_population,
           count(*) FILTER (is_known) AS n_matched
    FROM (SELECT unnest(['visits', 'new_visits']) AS source_table) LEFT JOIN seen USING (source_table) GROUP BY source_table
)
SELECT *, n_visit_patients - n_matched AS n_only_visits, n_population - n_matched AS n_only_population,
       n_visit_patients = n_population AS counts_equal, n_only_visits + n_only_population = 0 AS sets_equal
FROM sizes
