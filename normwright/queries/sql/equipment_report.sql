SELECT b.* EXCLUDE (item, kind, norm, rate_row_id), n.row_id AS norm_row_id, raw.resource_type, n.norm, n.remarks,
    target_qty_mat * n.norm AS calc_target_qty, act_qty_mat * n.norm AS calc_act_qty,
    remain_qty_mat * n.norm AS calc_remain_qty, n.norm IS NOT NULL AND target_qty_mat IS NOT NULL AS calc_ok
FROM based b
LEFT JOIN norms n ON n.boq_item IS NOT DISTINCT FROM b.item AND n.resource_id IS NOT DISTINCT FROM b.rsrc_id
LEFT JOIN boq_norms raw ON raw.row_id = n.row_id
WHERE kind = 'nonlabor'
UNION ALL BY NAME
SELECT * EXCLUDE (item, kind) FROM assigned WHERE kind = 'material'
