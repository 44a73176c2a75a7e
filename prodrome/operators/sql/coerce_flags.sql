SELECT row_seq, flag_columns.* FROM outcome_rows WHERE source_table = 'outcomes'
