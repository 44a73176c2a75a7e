SELECT source_table, code, disease, count(is_set) AS n_rows, count(DISTINCT nullif(eid, '')) AS n_patients
FROM (SELECT code, disease, unnest(['visits', 'new_visits']) AS source_table
      FROM indicator_columns JOIN diseases ON code IN target_codes)
LEFT JOIN (SELECT source_table, eid, unnest(all_codes) AS code, true AS is_set FROM visit_rows) USING (source_table, code)
GROUP BY ALL
