SELECT row_id, task_id, rsrc_id, rsrc_type, user_field_130, target_qty, act_qty, remain_qty,
    count(*) OVER same_row AS copies
FROM assigned
WINDOW same_row AS (PARTITION BY task_id, item, rsrc_id, kind, if(kind IN ('labor', 'nonlabor'), NULL, row_id))
QUALIFY row_id = min(row_id) OVER same_row
