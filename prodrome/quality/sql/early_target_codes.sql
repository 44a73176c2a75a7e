SELECT eid, diseases.disease AS code_disease, history.disease, min(event_dt) AS first_code_dt,
       max(lead_days) AS days_early, count(*) AS n_visits
FROM history JOIN diseases ON list_has_any(all_codes, target_codes) GROUP BY ALL
