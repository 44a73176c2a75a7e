SELECT eid, feature, value AS new_value, count(*) AS n_rows_changed
FROM (SELECT eid, unnest(statics) AS stored, generate_subscripts(statics, 1) AS place
      FROM visit_rows WHERE source_table = 'visits')
JOIN visit_features USING (place) JOIN population_cells USING (eid, feature)
WHERE (CASE WHEN isfinite(stored) THEN stored END) IS DISTINCT FROM value
GROUP BY ALL
