WITH entries AS (
    SELECT DISTINCT list_name, disease, code
    FROM disease_codes JOIN indicator_columns ON code = replace(icd_code, '.', ''), study
    WHERE code NOT IN leaking
)
SELECT list_name, disease, code,
       count(*) FILTER (record_type = 'x_row') AS n_x_rows, count(*) FILTER (record_type = 'y_row') AS n_y_rows,
       count(DISTINCT eid) AS n_patients, count(DISTINCT eid) FILTER (own_disease = disease) AS n_own_patients
FROM entries
LEFT JOIN (SELECT eid, record_type, disease AS own_disease, unnest(kept_codes) AS code FROM multiclass) USING (code)
GROUP BY list_name, disease, code
