SELECT row_seq, disease, class_id FROM outcome_rows WHERE source_table = 'outcomes'
