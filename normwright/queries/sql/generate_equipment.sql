WITH appended AS (
    SELECT * FROM assigned
    UNION ALL BY NAME
    SELECT a.row_id, n.row_id AS norm_row_id, task_id, user_field_130, item, n.resource_id AS rsrc_id,
        'Nonlabor' AS rsrc_type, 'nonlabor' AS kind, '' AS task__status_code, '' AS role_id, '' AS acct_id,
        '' AS rsrc__rsrc_name, 0 AS target_cost, 0 AS act_cost, 0 AS remain_cost, '' AS user_field_131,
        '' AS delete_record_flag
    FROM assigned a JOIN norms n ON n.boq_item IS NOT DISTINCT FROM a.item
)
SELECT a.* EXCLUDE (item, kind) REPLACE (
    if(kind = 'nonlabor', t.target_qty * norm, a.target_qty) AS target_qty,
    if(kind = 'nonlabor', t.act_qty * norm, a.act_qty) AS act_qty,
    if(kind = 'nonlabor', t.remain_qty * norm, a.remain_qty) AS remain_qty)
FROM appended a
LEFT JOIN totals t ON t.task_id IS NOT DISTINCT FROM a.task_id AND t.item IS NOT DISTINCT FROM a.item
LEFT JOIN rates r ON r.boq_item IS NOT DISTINCT FROM a.item AND r.resource_id IS NOT DISTINCT FROM a.rsrc_id
