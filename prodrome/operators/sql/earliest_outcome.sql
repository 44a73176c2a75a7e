SELECT eid, event_dt, row_seq, flag_columns.*, positive_count FROM index_rows
