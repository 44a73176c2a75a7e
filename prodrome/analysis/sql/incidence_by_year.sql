WITH at_risk AS (
    SELECT calendar_year, CASE WHEN positive_count = 1 AND year(event_dt) = calendar_year THEN disease END AS disease,
           count(*) OVER (PARTITION BY calendar_year) AS n_at_risk
    FROM first_visits LEFT JOIN index_rows USING (eid),
         (SELECT DISTINCT year(event_dt)::INTEGER AS calendar_year FROM index_rows)
    WHERE year(first_raw_event_dt) < calendar_year AND (event_dt IS NULL OR year(event_dt) >= calendar_year)
)
SELECT calendar_year, disease, count(*) AS n_new, n_at_risk, 1000 * count(*) / n_at_risk AS rate_per_1000
FROM at_risk WHERE disease IS NOT NULL GROUP BY calendar_year, disease, n_at_risk
