SELECT row_id, task_id, user_field_130, rsrc_id, target_qty_mat, norm,
    norm IS NOT NULL AND target_qty_mat IS NOT NULL AS calc_ok
FROM based WHERE kind = 'nonlabor'
