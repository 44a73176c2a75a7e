SELECT coalesce(disease, 'all') AS disease, coalesce(record_type, 'all') AS record_type,
       count(*) AS n_rows, count(DISTINCT eid) AS n_patients
FROM multiclass GROUP BY CUBE (multiclass.disease, multiclass.record_type)
