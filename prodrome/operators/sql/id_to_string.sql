SELECT row_seq, eid::VARCHAR AS eid FROM outcomes
