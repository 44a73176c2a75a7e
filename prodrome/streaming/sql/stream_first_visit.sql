SELECT eid, min(event_dt) AS first_raw_event_dt, count(*) AS n_visits FROM valid_visits GROUP BY eid
