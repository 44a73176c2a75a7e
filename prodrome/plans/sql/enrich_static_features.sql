SELECT eid, raw_dt AS event_dt, batch_no,
       coalesce(array_to_string(all_codes, ','), '') AS codes,
       coalesce(array_to_string(all_odd_cells, ','), '') AS odd_cells,
       coalesce(len([x FOR x IN features IF isfinite(x)]), 0)::INTEGER AS n_static,
       coalesce(list_sum(list_transform(features, lambda x, i: CASE WHEN isfinite(x) THEN abs(x) * i END)), 0)
           AS static_checksum
FROM visit_rows
LEFT JOIN (SELECT population_id AS eid, list_value(*COLUMNS('^f_')) AS features FROM population) USING (eid)
WHERE source_table = 'new_visits'
