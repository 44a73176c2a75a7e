SELECT eid, first_raw_event_dt FROM first_visits
