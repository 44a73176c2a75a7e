WITH input_rows AS (
    SELECT source_table, eid, raw_dt, event_dt, NULL::BIGINT AS row_seq FROM visit_rows WHERE source_table = 'visits'
    UNION ALL
    SELECT source_table, parsed.eid, outcomes.event_dt, parsed.event_dt, row_seq
    FROM outcome_rows AS parsed JOIN outcomes USING (row_seq) WHERE source_table = 'outcomes'
), fates AS (
    SELECT job, input_rows.source_table, eid, trim(raw_dt, ' ') AS spelled,
           CASE WHEN regexp_full_match(spelled, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN spelled[:10]
                WHEN regexp_full_match(spelled, '\d\d/\d\d/\d{4}') THEN concat_ws('-', spelled[7:], spelled[4:5], spelled[:2])
                WHEN regexp_full_match(spelled, '\d{8}') THEN concat_ws('-', spelled[:4], spelled[5:6], spelled[7:]) END AS day,
           CASE WHEN coalesce(eid, '') = '' THEN 'no_eid'
                WHEN input_rows.event_dt IS NULL
                    THEN if(try_cast(day AS DATE) IS NOT NULL AND NOT day ^@ '0000', 'other_date_form', 'bad_date')
                WHEN input_rows.source_table = 'outcomes'
                    THEN CASE WHEN input_rows.row_seq <> index_rows.row_seq THEN 'not_index_row'
                              WHEN positive_count <> 1 THEN 'unassigned' ELSE 'used' END
                WHEN positive_count IS NULL THEN 'no_outcome'
                WHEN positive_count <> 1 THEN 'unassigned'
                WHEN job = 'multiclass' AND first_raw_event_dt >= index_rows.event_dt THEN 'no_history'
                WHEN job = 'multiclass' AND input_rows.event_dt > index_rows.event_dt THEN 'after_diagnosis'
                ELSE 'used' END AS fate
    FROM input_rows LEFT JOIN index_rows USING (eid) LEFT JOIN first_visits USING (eid),
         (VALUES ('multiclass'), ('case_control')) AS jobs(job)
)
SELECT job, source_table, fate, count(*) AS n_rows, count(DISTINCT nullif(eid, '')) AS n_patients
FROM fates GROUP BY job, source_table, fate
