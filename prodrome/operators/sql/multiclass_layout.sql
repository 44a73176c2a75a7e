SELECT labelled.* EXCLUDE (raw_dt),
       visits.* EXCLUDE (eid, event_dt, i420, j841, j849, k501, k509, k746, k758, l905, l910, m349, n182, n183, n184, n185, n189)
FROM (SELECT DISTINCT eid, raw_dt, event_dt, diagnosis_event_dt, first_raw_event_dt, record_type, disease, class_id,
             flags[1] AS CKD, flags[2] AS Cardiac_Fibrosis, flags[3] AS MASH, flags[4] AS Pulmonary_fibrosis,
             flags[5] AS SSc_Connective_Tissue, flags[6] AS Crohns_Disease, flags[7] AS Fibrosis_of_Skin
      FROM multiclass) AS labelled
JOIN visits ON visits.eid = labelled.eid AND visits.event_dt = raw_dt
