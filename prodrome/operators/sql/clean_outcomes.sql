SELECT row_seq, eid, event_dt, flag_columns.*, positive_count FROM valid_outcomes
