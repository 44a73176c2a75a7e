SELECT source_table, code, count(*) FILTER (cell = 0) AS n_zero, count(*) FILTER (cell = 1) AS n_one,
       count(is_cell) - count(cell) AS n_null, count(*) FILTER (cell NOT IN (0, 1)) AS n_other,
       n_null + n_other = 0 AS is_binary
FROM (SELECT *, unnest(['visits', 'new_visits']) AS source_table FROM indicator_columns)
LEFT JOIN (SELECT source_table, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell, true AS is_cell FROM raw_visits)
    USING (source_table, place)
GROUP BY source_table, code
