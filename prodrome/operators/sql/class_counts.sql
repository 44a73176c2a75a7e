SELECT disease, class_id, (row_number() OVER (ORDER BY disease))::INTEGER AS row_no,
       count(*) AS n_assigned, count(*) FILTER (eligible) AS n_eligible
FROM assigned GROUP BY disease, class_id
