WITH outputs(dataset) AS (
    SELECT unnest(['ehr', 'multiclass'])
    UNION ALL SELECT unnest(['dataset_' || target, 'labels_' || target]) FROM targets
),
written(dataset, eid, n_cells) AS (
    SELECT 'ehr', eid, coalesce(list_count(statics), 0) FROM visit_rows
    UNION ALL
    SELECT 'multiclass', eid, coalesce(list_count(statics), 0)
    FROM combined_visits WHERE eligible AND event_dt <= diagnosis_event_dt
    UNION ALL
    SELECT 'dataset_' || target, eid, coalesce(list_count(statics), 0)
    FROM combined_visits, targets WHERE target <> disease OR (eligible AND event_dt <= diagnosis_event_dt)
    UNION ALL
    SELECT 'labels_' || target, eid, 0 FROM combined_assigned, targets
)
SELECT dataset, count(n_cells) AS n_rows, count(DISTINCT nullif(eid, '')) AS n_patients,
       coalesce(sum(n_cells), 0)::BIGINT AS n_static_cells
FROM outputs LEFT JOIN written USING (dataset) GROUP BY dataset
