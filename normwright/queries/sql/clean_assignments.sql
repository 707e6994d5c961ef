SELECT row_id, proj_id, task_id AS activity_id, rsrc_id AS resource_id, rsrc_type AS resource_type,
    if(kind IN ('material', 'labor', 'nonlabor'), kind, 'other') AS type_class, item AS boq_item,
    target_qty AS budgeted_units, act_qty AS actual_units, remain_qty AS remaining_units
FROM assigned
