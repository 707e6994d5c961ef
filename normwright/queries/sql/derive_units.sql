SELECT row_id, task_id, user_field_130, rsrc_id, target_qty_mat * norm AS target_qty, act_qty_mat * norm AS act_qty,
    remain_qty_mat * norm AS remain_qty
FROM based WHERE kind = 'nonlabor'
