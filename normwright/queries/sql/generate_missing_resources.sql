WITH owners AS (
    SELECT task_id, item, arg_min(proj_id, row_id) AS proj_id FROM assigned WHERE kind = 'material' GROUP BY ALL
)
SELECT t.task_id, t.item AS user_field_130, r.resource_id AS rsrc_id, valid_type AS rsrc_type, o.proj_id,
    status AS task__status_code, t.target_qty * coalesce(norm, 0) AS target_qty,
    t.act_qty * coalesce(norm, 0) AS act_qty, t.remain_qty * coalesce(norm, 0) AS remain_qty
FROM totals t
JOIN owners o ON o.task_id IS NOT DISTINCT FROM t.task_id AND o.item IS NOT DISTINCT FROM t.item
JOIN statuses s ON s.task_id IS NOT DISTINCT FROM t.task_id
JOIN valid_rates r ON r.boq_item IS NOT DISTINCT FROM t.item
ANTI JOIN assigned a ON a.task_id IS NOT DISTINCT FROM t.task_id AND a.item IS NOT DISTINCT FROM t.item
    AND a.rsrc_id IS NOT DISTINCT FROM r.resource_id
