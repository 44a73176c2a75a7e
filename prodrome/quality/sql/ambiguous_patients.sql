SELECT eid, event_dt, positive_count,
       array_to_string(list_filter(disease_names, lambda name, i: flags[i] > 0), ',') AS diseases
FROM index_rows, study WHERE positive_count > 1
