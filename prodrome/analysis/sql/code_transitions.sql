WITH steps AS (SELECT *, lead(day_codes) OVER (PARTITION BY eid ORDER BY event_dt) AS next_codes FROM history_days)
SELECT disease, from_code, to_code, count(*) AS n_steps, count(DISTINCT eid) AS n_patients
FROM (SELECT *, unnest(next_codes) AS to_code FROM (SELECT *, unnest(day_codes) AS from_code FROM steps))
GROUP BY ALL
