SELECT source_table, file_name, place::INTEGER AS column_no, raw_name, name FROM csv_names
