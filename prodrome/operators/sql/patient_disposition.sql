SELECT eid,
       CASE WHEN event_dt IS NULL THEN 'no_outcome'
            WHEN positive_count < 1 THEN 'no_disease'
            WHEN positive_count > 1 THEN 'ambiguous'
            WHEN first_raw_event_dt IS NULL THEN 'no_visits'
            WHEN event_dt < first_raw_event_dt THEN 'before_first_visit'
            WHEN event_dt = first_raw_event_dt THEN 'at_first_visit'
            ELSE 'eligible' END AS status,
       event_dt AS index_dt, positive_count, CASE WHEN positive_count = 1 THEN disease END AS disease, first_raw_event_dt
FROM index_rows FULL JOIN first_visits USING (eid)
