SELECT row_number() OVER (ORDER BY eid, event_dt, row_seq) AS row_no, row_seq, eid, event_dt FROM valid_outcomes
