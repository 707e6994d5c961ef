SELECT row_id, proj_id, task_id, rsrc_id, user_field_130, target_qty_mat IS NOT NULL AS has_material,
    CASE WHEN rate_row_id IS NULL THEN 'missing' WHEN norm IS NULL THEN 'unparseable' ELSE 'ok' END AS norm_state,
    target_qty
FROM based WHERE kind IN ('labor', 'nonlabor') AND (NOT has_material OR norm_state <> 'ok')
