SELECT * RENAME (task_id AS activity_id, rsrc_id AS resource_id, rsrc_type AS resource_type,
    user_field_130 AS boq_item, target_qty AS budgeted_units, act_qty AS actual_units, remain_qty AS remaining_units)
FROM assignments
