SELECT row_seq, positive_count FROM outcome_rows WHERE source_table = 'outcomes'
