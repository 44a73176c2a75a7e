SELECT eid AS population_id, split_part(feature, '_', 2)::INTEGER AS field_id,
       split_part(feature, '_', 3)::INTEGER AS instance_no, split_part(feature, '_', 4)::INTEGER AS slot_no,
       value AS first_value, (count(*) OVER (PARTITION BY eid, field_id))::INTEGER AS n_values
FROM population_cells WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY eid, field_id ORDER BY instance_no, slot_no) = 1
