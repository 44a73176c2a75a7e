SELECT eid, feature, count(*) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM (SELECT DISTINCT eid, feature, CASE WHEN isfinite(statics[place]) THEN statics[place] + 0.0 END AS value
      FROM valid_visits, visit_features)
GROUP BY ALL HAVING count(*) > 1
