SELECT nullif(nullif(COLUMNS(*)::VARCHAR, ''), 'NA') FROM outcomes
