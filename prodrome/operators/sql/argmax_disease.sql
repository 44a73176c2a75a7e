SELECT row_seq, disease FROM outcome_rows WHERE source_table = 'outcomes'
