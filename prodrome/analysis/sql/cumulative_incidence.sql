WITH followed AS (
    SELECT coalesce(event_dt, last_dt) - first_dt AS day,
           CASE WHEN positive_count = 1 THEN disease WHEN event_dt IS NOT NULL THEN 'unassigned' END AS cause
    FROM (SELECT eid, min(event_dt) AS first_dt, max(event_dt) AS last_dt FROM valid_visits GROUP BY eid)
    LEFT JOIN index_rows USING (eid)
    WHERE event_dt IS NULL OR event_dt > first_dt
), risk_sets AS (
    SELECT day, count(cause) AS n_events, sum(count(*)) OVER (ORDER BY day DESC) AS n_at_risk FROM followed GROUP BY day
), event_weights AS (
    SELECT day, coalesce(product(1 - n_events / n_at_risk)
                             OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) / n_at_risk AS weight
    FROM risk_sets
), horizons AS (
    SELECT years::INTEGER AS follow_up_years, (SELECT count(*) FROM followed WHERE day >= 365 * years) AS n_at_risk
    FROM range(1, 31) AS spans(years)
)
SELECT causes.cause, follow_up_years, n_at_risk, count(weight) AS n_events, coalesce(sum(weight), 0) AS incidence
FROM (SELECT disease AS cause FROM diseases UNION ALL SELECT 'unassigned') AS causes CROSS JOIN horizons
LEFT JOIN (SELECT * FROM followed JOIN event_weights USING (day)) AS events
    ON events.cause = causes.cause AND day <= 365 * follow_up_years
GROUP BY causes.cause, follow_up_years, n_at_risk
