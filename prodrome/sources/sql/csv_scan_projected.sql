SELECT nullif(nullif(COLUMNS(['eid', 'event_dt']), ''), 'NA') FROM new_visits
