WITH readings AS (
    SELECT raw_dt AS raw_text, count(*) AS n_rows, trim(raw_dt, ' ') AS t,
           CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN 'timestamp'
                WHEN regexp_full_match(t, '\d\d/\d\d/\d{4}') THEN 'day_first'
                WHEN regexp_full_match(t, '\d{8}') THEN 'compact' END AS form,
           CASE form WHEN 'timestamp' THEN t[1:10]
                     WHEN 'day_first' THEN concat_ws('-', t[7:10], t[4:5], t[1:2])
                     WHEN 'compact' THEN concat_ws('-', t[1:4], t[5:6], t[7:8]) END AS iso,
           CASE WHEN NOT iso ^@ '0000' THEN try_cast(iso AS DATE) END AS recovered
    FROM visit_rows WHERE source_table = 'visits' AND raw_dt IS NOT NULL AND event_dt IS NULL GROUP BY raw_dt
)
SELECT raw_text, if(recovered IS NULL, 'unreadable', form) AS date_form, recovered AS event_dt, n_rows FROM readings
