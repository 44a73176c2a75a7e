SELECT file_name, line_no, eid, event_dt,
       flags[1] AS ckd, flags[2] AS cardiac_fibrosis, flags[3] AS mash, flags[4] AS pulmonary_fibrosis,
       flags[5] AS ssc_connective_tissue, flags[6] AS crohns_disease, flags[7] AS fibrosis_of_skin
FROM csv_outcomes
