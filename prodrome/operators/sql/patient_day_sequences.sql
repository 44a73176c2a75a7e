SELECT eid, class_id, count(*)::INTEGER AS n_days,
       string_agg(concat(event_dt, ':', array_to_string(day_codes, ',')), ';' ORDER BY event_dt) AS day_sequence
FROM history_days GROUP BY ALL
