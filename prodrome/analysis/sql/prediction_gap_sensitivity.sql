SELECT disease, gap_days, count(DISTINCT eid) FILTER (lead_days > gap_days) AS n_patients,
       count(*) FILTER (lead_days > gap_days) AS n_x_rows, count(DISTINCT eid) - n_patients AS n_lost
FROM (SELECT disease, unnest([0, 30, 180, 365, 730]) AS gap_days FROM diseases) LEFT JOIN history USING (disease)
GROUP BY disease, gap_days
