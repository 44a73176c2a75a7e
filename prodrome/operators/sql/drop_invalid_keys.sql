SELECT eid, event_dt FROM valid_visits
