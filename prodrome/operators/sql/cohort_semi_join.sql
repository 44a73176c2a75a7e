SELECT eid, event_dt, codes FROM valid_visits SEMI JOIN cohort USING (eid)
