SELECT *, code IN (SELECT code FROM indicator_columns) AS has_column
FROM (SELECT list_name, disease, replace(icd_code, '.', '') AS code, count(*) AS n_entries FROM disease_codes GROUP BY ALL)
