SELECT *
FROM (SELECT file_name, line_no, name, cell FROM csv_cells WHERE source_table = 'outcome_csv')
PIVOT (max(cell) FOR name IN ('eid', 'event_dt', 'CKD', 'Cardiac_Fibrosis', 'MASH', 'Pulmonary_fibrosis',
                              'SSc_Connective_Tissue', 'Crohns_Disease', 'Fibrosis_of_Skin'))
