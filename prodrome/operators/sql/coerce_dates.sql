SELECT eid, raw_dt AS raw_text, event_dt FROM visit_rows WHERE source_table = 'visits'
