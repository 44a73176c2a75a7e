SELECT disease, count(*) AS n_patients FROM index_rows WHERE positive_count = 1 GROUP BY disease ORDER BY disease
