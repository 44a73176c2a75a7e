SELECT eid, event_dt, coalesce(array_to_string(all_codes, ','), '') AS codes,
       coalesce(array_to_string(all_odd_cells, ','), '') AS odd_cells, n_static, static_checksum
FROM visit_rows WHERE source_table = 'new_visits' AND is_valid
