SELECT row_id, task_id, rsrc_id, rsrc_type, user_field_130, target_qty, act_qty, remain_qty
FROM assigned WHERE kind = 'material'
