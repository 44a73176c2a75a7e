SELECT labelled.* EXCLUDE (raw_dt),
       visits.* EXCLUDE (eid, event_dt, i420, j841, j849, k501, k509, k746, k758, l905, l910, m349, n182, n183, n184, n185, n189)
FROM (SELECT DISTINCT target, eid, raw_dt, event_dt, y_label, record_type FROM case_control) AS labelled
JOIN visits ON visits.eid = labelled.eid AND visits.event_dt = raw_dt
