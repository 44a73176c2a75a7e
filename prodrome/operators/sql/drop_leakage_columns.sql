SELECT eid, raw_dt AS event_dt, codes, odd_cells, n_static, static_checksum FROM visit_rows WHERE source_table = 'visits'
