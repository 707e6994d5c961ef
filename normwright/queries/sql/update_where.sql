SELECT row_id, task_id, user_field_130, rsrc_id, coalesce(target_qty_mat * norm, target_qty) AS target_qty,
    coalesce(act_qty_mat * norm, act_qty) AS act_qty, coalesce(remain_qty_mat * norm, remain_qty) AS remain_qty
FROM based WHERE kind = 'nonlabor'
