WITH yearly AS (SELECT disease, eid, ceil(lead_days / 365)::INTEGER AS years_before, kept_codes FROM history)
SELECT disease, years_before, code, count(DISTINCT eid) AS n_patients, n_seen, n_patients / n_seen AS share
FROM (SELECT *, unnest(kept_codes) AS code FROM yearly)
JOIN (SELECT disease, years_before, count(DISTINCT eid) AS n_seen FROM yearly GROUP BY ALL) USING (disease, years_before)
GROUP BY disease, years_before, code, n_seen
