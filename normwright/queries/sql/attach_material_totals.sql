SELECT row_id, task_id, user_field_130, rsrc_id, target_qty_mat, act_qty_mat, remain_qty_mat
FROM based WHERE kind = 'nonlabor'
