SELECT eid, disease, count(*) AS n_visits, count(DISTINCT event_dt)::INTEGER AS n_days,
       list_unique(flatten(list(kept_codes)))::INTEGER AS n_codes,
       max(lead_days) AS history_days, min(lead_days) AS days_since_last,
       nullif(max(gap), 0)::INTEGER AS longest_gap_days, count(*) FILTER (lead_days <= 365) AS n_visits_last_year
FROM (SELECT *, event_dt - lag(event_dt) OVER (PARTITION BY eid ORDER BY event_dt) AS gap FROM history)
GROUP BY eid, disease
