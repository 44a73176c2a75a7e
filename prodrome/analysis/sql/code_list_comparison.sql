WITH lists AS (SELECT list_name, list(DISTINCT replace(icd_code, '.', '')) AS listed FROM disease_codes GROUP BY list_name)
SELECT list_name, len(listed)::INTEGER AS n_codes,
       (SELECT count(*) FROM indicator_columns WHERE code IN listed)::INTEGER AS n_columns,
       count(eid) AS n_rows_changed, count(DISTINCT eid) AS n_patients_changed,
       count(eid) FILTER (list_has_all(listed, all_codes)) AS n_rows_emptied
FROM lists LEFT JOIN history ON list_has_any(all_codes, listed) GROUP BY list_name, listed
