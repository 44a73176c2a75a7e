WITH RECURSIVE
-- The seven diseases, in class order, with the ICD-10 codes that define them.
diseases(class_id, disease, target_codes) AS (VALUES
    (0, 'CKD', ['N18', 'N181', 'N182', 'N183', 'N184', 'N185', 'N189']),
    (1, 'Cardiac_Fibrosis', ['I40', 'I409', 'I420', 'I423', 'I424', 'I425', 'I514']),
    (2, 'MASH', ['K74', 'K746', 'K75', 'K758', 'K7581']),
    (3, 'Pulmonary_fibrosis', ['J841', 'J8410', 'J84112', 'J8417', 'J848', 'J8489', 'J849']),
    (4, 'SSc_Connective_Tissue', ['M34', 'M340', 'M341', 'M342', 'M348', 'M349']),
    (5, 'Crohns_Disease', ['K50', 'K501', 'K508', 'K509']),
    (6, 'Fibrosis_of_Skin', ['L905', 'L91', 'L910'])
),
targets AS (SELECT disease AS target FROM diseases),
study AS (SELECT list(disease ORDER BY class_id) AS disease_names, flatten(list(target_codes)) AS leaking FROM diseases),
indicator_columns AS (
    SELECT upper(column_name) AS code, row_number() OVER () AS place
    FROM (DESCRIBE visits) WHERE regexp_full_match(column_name, '[a-z]\d+')
),
visit_features AS (
    SELECT column_name AS feature, row_number() OVER () AS place FROM (DESCRIBE visits) WHERE column_name ^@ 'f_'
),
population_features AS (SELECT column_name AS feature FROM (DESCRIBE population) WHERE column_name ^@ 'f_'),
population_cells AS (
    SELECT population_id AS eid, feature, value AS raw_value, CASE WHEN isfinite(value) THEN value END AS value
    FROM population UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^f_')))
),
merged_statics AS (
    SELECT eid, list(raw_value ORDER BY place) AS statics FROM population_cells JOIN visit_features USING (feature) GROUP BY eid
),

-- Every row of both visit tables, valid or not. Later visits take their static values from the population.
raw_visits AS (
    SELECT 'visits' AS source_table, eid, event_dt AS raw_dt, NULL::INTEGER AS batch_no,
           list_value(*COLUMNS('^[a-z]\d+$')) AS cells, list_value(*COLUMNS('^f_')) AS statics
    FROM visits
    UNION ALL
    SELECT 'new_visits', eid, event_dt, batch_no, list_value(*COLUMNS('^[a-z]\d+$')), statics
    FROM new_visits LEFT JOIN merged_statics USING (eid)
),
visit_rows AS (
    SELECT source_table, eid, raw_dt, batch_no, cells, statics,
           CASE WHEN regexp_full_match(raw_dt, ' *\d{4}-\d\d?-\d\d? *') AND NOT trim(raw_dt) ^@ '0000'
                THEN try_cast(trim(raw_dt) AS DATE) END AS event_dt,
           coalesce(eid <> '' AND event_dt IS NOT NULL, false) AS is_valid,
           list_filter(range(1, len(cells) + 1), lambda i: cells[i] IS DISTINCT FROM 0) AS marked,
           list_sort(list_zip(list_select(code_names, marked), list_select(cells, marked))) AS marks,
           [m[1] FOR m IN marks IF m[2] = 1] AS all_codes,
           [c FOR c IN all_codes IF c NOT IN leaking] AS kept_codes,
           coalesce(array_to_string(kept_codes, ','), '') AS codes,
           [m[1] || '=' || coalesce(m[2]::VARCHAR, 'null') FOR m IN marks IF m[2] IS DISTINCT FROM 1] AS all_odd_cells,
           coalesce(array_to_string([c FOR c IN all_odd_cells IF split_part(c, '=', 1) NOT IN leaking], ','), '') AS odd_cells,
           coalesce(len([x FOR x IN statics IF isfinite(x)]), 0)::INTEGER AS n_static,
           coalesce(list_sum(list_transform(statics, lambda x, i: CASE WHEN isfinite(x) THEN abs(x) * i END)), 0)
               AS static_checksum
    FROM raw_visits, study, (SELECT list(code ORDER BY place) AS code_names FROM indicator_columns)
),

-- Every row of both outcome tables, valid or not.
raw_outcomes AS (
    SELECT 'outcomes' AS source_table, * FROM outcomes
    UNION ALL BY NAME
    SELECT 'new_outcomes' AS source_table, * FROM new_outcomes
),
outcome_rows AS (
    SELECT source_table, row_seq, eid,
           CASE WHEN regexp_full_match(raw_dt, ' *\d{4}-\d\d?-\d\d? *') AND NOT trim(raw_dt) ^@ '0000'
                THEN try_cast(trim(raw_dt) AS DATE) END AS event_dt,
           coalesce(eid <> '' AND event_dt IS NOT NULL, false) AS is_valid,
           [coalesce(CASE WHEN regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                          THEN try_cast(trunc(try_cast(trim(f) AS DOUBLE)) AS INTEGER) END, 0)
            FOR f IN [ckd, cardiac_fibrosis, mash, pulmonary_fibrosis, ssc_connective_tissue, crohns_disease, fibrosis_of_skin]
           ] AS flags,
           list_sum(flags)::BIGINT AS positive_count,
           (list_position(flags, list_max(flags)) - 1)::INTEGER AS class_id,
           disease_names[class_id + 1] AS disease,
           {'ckd': flags[1], 'cardiac_fibrosis': flags[2], 'mash': flags[3], 'pulmonary_fibrosis': flags[4],
            'ssc_connective_tissue': flags[5], 'crohns_disease': flags[6], 'fibrosis_of_skin': flags[7]} AS flag_columns
    FROM (SELECT * RENAME (event_dt AS raw_dt) FROM raw_outcomes), study
),

-- The study on the first delivery.
valid_visits AS (SELECT * FROM visit_rows WHERE is_valid AND source_table = 'visits'),
valid_outcomes AS (SELECT * FROM outcome_rows WHERE is_valid AND source_table = 'outcomes'),
index_rows AS (SELECT * FROM valid_outcomes QUALIFY row_number() OVER (PARTITION BY eid ORDER BY event_dt, row_seq) = 1),
first_visits AS (SELECT eid, min(event_dt) AS first_raw_event_dt FROM valid_visits GROUP BY eid),
assigned AS (
    SELECT eid, event_dt AS diagnosis_event_dt, disease, class_id, first_raw_event_dt, flags, flag_columns,
           coalesce(first_raw_event_dt < event_dt, false) AS eligible
    FROM index_rows LEFT JOIN first_visits USING (eid) WHERE positive_count = 1
),
cohort AS (SELECT * FROM assigned WHERE eligible),
assigned_visits AS (
    SELECT *, (diagnosis_event_dt - event_dt)::INTEGER AS lead_days FROM valid_visits JOIN assigned USING (eid)
),
history AS (SELECT * FROM assigned_visits WHERE lead_days > 0),
history_days AS (
    SELECT eid, disease, class_id, event_dt, list_sort(list_distinct(flatten(list(kept_codes)))) AS day_codes
    FROM history GROUP BY eid, disease, class_id, event_dt
),
edges AS (SELECT DISTINCT eid, disease, unnest(kept_codes) AS code FROM history),
multiclass AS (
    SELECT *, CASE WHEN lead_days > 0 THEN 'x_row' ELSE 'y_row' END AS record_type
    FROM assigned_visits WHERE eligible AND lead_days >= 0
),
case_control AS (
    SELECT *, disease AS target, 1 AS y_label FROM multiclass
    UNION ALL BY NAME
    SELECT *, 0 AS y_label, 'control' AS record_type FROM assigned_visits JOIN targets ON target <> disease
),

-- The study on all deliveries together; on a date tie the first delivery wins.
combined_assigned AS (
    SELECT eid, event_dt AS diagnosis_event_dt, disease, class_id, first_raw_event_dt, flags,
           coalesce(first_raw_event_dt < event_dt, false) AS eligible
    FROM (SELECT * FROM outcome_rows WHERE is_valid
          QUALIFY row_number() OVER (PARTITION BY eid ORDER BY event_dt, source_table = 'new_outcomes', row_seq) = 1)
    LEFT JOIN (SELECT eid, min(event_dt) AS first_raw_event_dt FROM visit_rows WHERE is_valid GROUP BY eid) USING (eid)
    WHERE positive_count = 1
),
combined_visits AS (SELECT * FROM visit_rows JOIN combined_assigned USING (eid) WHERE is_valid),

-- The delivered CSV files.
csv_lines AS (
    SELECT *, CASE WHEN line_text <> '' THEN string_split(line_text, ',') ELSE [] END AS raw_cells
    FROM (SELECT 'outcome_csv' AS source_table, * FROM outcome_csv UNION ALL SELECT 'visit_csv', * FROM visit_csv)
),
csv_files AS (
    SELECT source_table, file_name, coalesce(raw_cells, []) AS raw_names,
           [trim(n, ' ' || chr(9)) FOR n IN raw_names] AS names,
           [n FOR n IN ['eid', 'event_dt'] || if(source_table = 'outcome_csv', disease_names, []) IF n NOT IN names] AS missing,
           len(missing) = 0 AND list_unique(names) = len(names) AS admitted
    FROM (SELECT DISTINCT source_table, file_name FROM csv_lines)
    LEFT JOIN (SELECT * FROM csv_lines WHERE line_no = 1) USING (source_table, file_name), study
),
csv_names AS (
    SELECT source_table, file_name, generate_subscripts(names, 1) AS place, unnest(raw_names) AS raw_name, unnest(names) AS name
    FROM csv_files
),
csv_cells AS (
    SELECT source_table, file_name, line_no, name, CASE WHEN raw_cell NOT IN ('', 'NA') THEN raw_cell END AS cell,
           CASE WHEN regexp_full_match(raw_cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(trim(raw_cell) AS DOUBLE) END AS number,
           contains(name, '.') AS is_static,
           NOT is_static AND name NOT IN ('eid', 'event_dt') AS is_indicator,
           name NOT IN ('eid', 'event_dt') AND name NOT IN (SELECT unnest(leaking) FROM study) AS is_feature
    FROM (SELECT source_table, file_name, line_no, generate_subscripts(raw_cells, 1) AS place, unnest(raw_cells) AS raw_cell
          FROM csv_lines JOIN csv_files USING (source_table, file_name)
          WHERE admitted AND line_no <> 1 AND len(raw_cells) = len(names))
    JOIN csv_names USING (source_table, file_name, place)
),
csv_rows AS (
    SELECT *, CASE WHEN regexp_full_match(raw_dt, ' *\d{4}-\d\d?-\d\d? *') AND NOT trim(raw_dt) ^@ '0000'
                   THEN try_cast(trim(raw_dt) AS DATE) END AS event_dt
    FROM (SELECT source_table, file_name, line_no,
                 max(cell) FILTER (name = 'eid') AS eid, max(cell) FILTER (name = 'event_dt') AS raw_dt
          FROM csv_cells GROUP BY ALL)
),
csv_outcomes AS (
    SELECT file_name, line_no, eid, event_dt,
           list(coalesce(try_cast(trunc(number) AS INTEGER), 0) ORDER BY class_id) AS flags
    FROM csv_rows JOIN csv_cells USING (source_table, file_name, line_no) JOIN diseases ON name = disease
    WHERE source_table = 'outcome_csv' AND eid IS NOT NULL AND event_dt IS NOT NULL GROUP BY ALL
),
csv_visits AS (SELECT * FROM csv_rows WHERE source_table = 'visit_csv' AND eid IS NOT NULL AND event_dt IS NOT NULL),
csv_assigned_visits AS (
    SELECT *, first_raw_event_dt < diagnosis_event_dt AND event_dt <= diagnosis_event_dt AS is_case_row
    FROM (SELECT *, min(event_dt) OVER (PARTITION BY eid) AS first_raw_event_dt FROM csv_visits)
    JOIN (SELECT eid, event_dt AS diagnosis_event_dt, (list_position(flags, list_max(flags)) - 1)::INTEGER AS class_id
          FROM csv_outcomes
          QUALIFY row_number() OVER (PARTITION BY eid ORDER BY event_dt, file_name, line_no) = 1 AND list_sum(flags) = 1
         ) USING (eid)
    JOIN diseases USING (class_id)
)
