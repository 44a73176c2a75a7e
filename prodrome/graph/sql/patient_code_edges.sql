SELECT eid, code, count(*) AS n_visits, min(event_dt) AS first_dt, max(event_dt) AS last_dt
FROM (SELECT eid, event_dt, unnest(kept_codes) AS code FROM history) GROUP BY ALL
