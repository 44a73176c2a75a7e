SELECT DISTINCT eid FROM visits WHERE eid <> ''
