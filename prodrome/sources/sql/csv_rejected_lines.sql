WITH counted AS (
    -- With a comma put before the line, a cell is a comma, a quoted stretch if it opens with one, and plain text.
    SELECT source_table, file_name, line_no,
           CASE WHEN line_text <> '' THEN regexp_extract_all(',' || line_text, ',("([^"]|"")*"?)?[^,]*') ELSE [] END AS cells,
           len(cells)::INTEGER AS n_cells
    FROM csv_lines
), judged AS (
    SELECT source_table, file_name, line_no,
           CASE WHEN NOT admitted THEN 'refused_file'
                WHEN n_cells = 0 THEN 'blank'
                WHEN regexp_full_match(cells[-1], ',"([^"]|"")*') THEN 'open_quote'
                WHEN n_cells < n_columns THEN 'short'
                WHEN n_cells > n_columns THEN 'long' END AS reason,
           n_cells
    FROM counted JOIN csv_files USING (source_table, file_name)
    LEFT JOIN (SELECT source_table, file_name, n_cells AS n_columns FROM counted WHERE line_no = 1) USING (source_table, file_name)
    WHERE line_no <> 1
)
SELECT * FROM judged WHERE reason IS NOT NULL
