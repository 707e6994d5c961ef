WITH appended AS (
    SELECT * FROM assigned
    UNION ALL BY NAME
    SELECT a.row_id, n.row_id AS norm_row_id, a.task_id, user_field_130, item, n.resource_id AS rsrc_id,
        valid_type AS rsrc_type, lower(valid_type) AS kind, status AS task__status_code, '' AS role_id, '' AS acct_id,
        '' AS rsrc__rsrc_name, 0 AS target_cost, 0 AS act_cost, 0 AS remain_cost, '' AS user_field_131,
        '' AS delete_record_flag
    FROM assigned a
    JOIN norms n ON n.boq_item IS NOT DISTINCT FROM a.item AND valid_type IS NOT NULL
    JOIN statuses s ON s.task_id IS NOT DISTINCT FROM a.task_id
)
SELECT a.* EXCLUDE (item, kind) REPLACE (
    coalesce(if(kind IN ('labor', 'nonlabor'), t.target_qty * norm, a.target_qty), 0) AS target_qty,
    coalesce(if(kind IN ('labor', 'nonlabor'), t.act_qty * norm, a.act_qty), 0) AS act_qty,
    coalesce(if(kind IN ('labor', 'nonlabor'), t.remain_qty * norm, a.remain_qty), 0) AS remain_qty)
FROM appended a
LEFT JOIN totals t ON t.task_id IS NOT DISTINCT FROM a.task_id AND t.item IS NOT DISTINCT FROM a.item
LEFT JOIN valid_rates r ON r.boq_item IS NOT DISTINCT FROM a.item AND r.resource_id IS NOT DISTINCT FROM a.rsrc_id
