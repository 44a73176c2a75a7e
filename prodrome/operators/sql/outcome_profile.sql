SELECT count(*) AS outcome_rows, count(DISTINCT eid) AS outcome_patients FROM valid_outcomes
