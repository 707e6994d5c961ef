-- The cleaned tables that every statement in this folder can use. Names ending in _z count unparseable numbers as 0.
WITH assigned AS (
    SELECT * REPLACE (
        strip(task_id) AS task_id, strip(rsrc_id) AS rsrc_id, strip(rsrc_type) AS rsrc_type,
        strip(user_field_130) AS user_field_130,
        number(target_qty) AS target_qty, number(act_qty) AS act_qty, number(remain_qty) AS remain_qty
    ), strip(user_field_130) AS item, coalesce(lower(strip(rsrc_type)), '') AS kind
    FROM assignments
), reassigned AS (
    SELECT * REPLACE (
        strip(task_id) AS task_id, strip(rsrc_id) AS rsrc_id, strip(rsrc_type) AS rsrc_type,
        strip(user_field_130) AS user_field_130,
        number(target_qty) AS target_qty, number(act_qty) AS act_qty, number(remain_qty) AS remain_qty
    ), strip(user_field_130) AS item, coalesce(lower(strip(rsrc_type)), '') AS kind
    FROM assignments_revised
), edits AS (
    SELECT DISTINCT * REPLACE (
        strip(task_id) AS task_id, strip(rsrc_id) AS rsrc_id, strip(rsrc_type) AS rsrc_type,
        strip(user_field_130) AS user_field_130,
        number(target_qty) AS target_qty, number(act_qty) AS act_qty, number(remain_qty) AS remain_qty
    ), strip(user_field_130) AS item, coalesce(lower(strip(rsrc_type)), '') AS kind,
        coalesce(strip(delete_record_flag) IN ('d', 'D'), false) AS deleted
    FROM assignment_changes
), last_edits AS (
    SELECT * FROM edits QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
), edited AS (
    SELECT row_id, task_id, item, rsrc_id, kind, target_qty, act_qty, remain_qty
    FROM assigned WHERE row_id NOT IN (SELECT row_id FROM last_edits)
    UNION ALL
    SELECT row_id, task_id, item, rsrc_id, kind, target_qty, act_qty, remain_qty FROM last_edits WHERE NOT deleted
), edited_totals AS (
    SELECT task_id, item, coalesce(sum(target_qty), 0) AS target_qty, coalesce(sum(act_qty), 0) AS act_qty,
        coalesce(sum(remain_qty), 0) AS remain_qty
    FROM edited WHERE kind = 'material' GROUP BY ALL
), norms AS (
    SELECT row_id, strip(boq_item) AS boq_item, strip(resource_id) AS resource_id,
        strip(resource_type) AS resource_type, number(norm) AS norm, remarks,
        CASE lower(strip(resource_type)) WHEN 'labor' THEN 'Labor' WHEN 'nonlabor' THEN 'Nonlabor' END AS valid_type
    FROM boq_norms
), rates AS (
    SELECT * FROM norms QUALIFY row_number() OVER (PARTITION BY boq_item, resource_id ORDER BY row_id DESC) = 1
), rates_z AS (
    SELECT * REPLACE (coalesce(norm, 0) AS norm) FROM rates
), valid_rates AS (
    SELECT * FROM norms WHERE valid_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY boq_item, resource_id ORDER BY row_id DESC) = 1
), revisions AS (
    SELECT DISTINCT revision_id, effective_at, strip(boq_item) AS boq_item, strip(resource_id) AS resource_id,
        number(norm) AS norm,
        CASE lower(strip(resource_type)) WHEN 'labor' THEN 'Labor' WHEN 'nonlabor' THEN 'Nonlabor' END AS valid_type
    FROM norm_revisions
), last_revisions AS (
    SELECT * FROM revisions
    QUALIFY row_number() OVER (PARTITION BY boq_item, resource_id ORDER BY effective_at DESC, revision_id DESC) = 1
), revised_rates AS (
    SELECT boq_item, resource_id, valid_type AS resource_type, norm, revision_id, effective_at,
        CASE WHEN revision_id IS NULL THEN 'kept' WHEN count(row_id) OVER same_key = 0 THEN 'inserted'
            ELSE 'updated' END AS action
    FROM (SELECT * FROM norms UNION ALL BY NAME SELECT * FROM revisions) WHERE valid_type IS NOT NULL
    WINDOW same_key AS (PARTITION BY boq_item, resource_id)
    QUALIFY row_number() OVER (same_key ORDER BY effective_at DESC NULLS LAST, revision_id DESC, row_id DESC) = 1
), reports AS (
    SELECT DISTINCT * REPLACE (strip(task_id) AS task_id, strip(boq_item) AS boq_item, number(qty) AS qty)
    FROM material_progress
), first_lines AS (
    SELECT * REPLACE (strip(boq_item) AS boq_item) FROM boq_items WHERE boq_item IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY strip(boq_item) ORDER BY line_id) = 1
), totals AS (
    SELECT task_id, item, count(*) AS material_rows, coalesce(sum(target_qty), 0) AS target_qty,
        coalesce(sum(act_qty), 0) AS act_qty, coalesce(sum(remain_qty), 0) AS remain_qty
    FROM assigned WHERE kind = 'material' GROUP BY ALL
), statuses AS (
    SELECT task_id, arg_min(task__status_code, row_id) AS status FROM assigned GROUP BY ALL
), based AS (
    SELECT a.*, t.target_qty AS target_qty_mat, t.act_qty AS act_qty_mat, t.remain_qty AS remain_qty_mat,
        r.norm, r.row_id AS rate_row_id
    FROM assigned a
    LEFT JOIN totals t ON t.task_id IS NOT DISTINCT FROM a.task_id AND t.item IS NOT DISTINCT FROM a.item
    LEFT JOIN rates r ON r.boq_item IS NOT DISTINCT FROM a.item AND r.resource_id IS NOT DISTINCT FROM a.rsrc_id
), demand_z AS (
    SELECT a.proj_id, a.task_id, a.item, r.resource_id,
        CAST(a.start_date AS DATE) AS first_day, CAST(a.end_date AS DATE) AS last_day,
        coalesce(a.target_qty, 0) * r.norm AS target_units, coalesce(a.act_qty, 0) * r.norm AS act_units,
        coalesce(a.remain_qty, 0) * r.norm AS remain_units
    FROM assigned a JOIN rates_z r ON r.boq_item IS NOT DISTINCT FROM a.item WHERE a.kind = 'material'
), earlier AS (
    SELECT * REPLACE (strip(task_id) AS task_id, strip(rsrc_id) AS rsrc_id) FROM assignments
), later AS (
    SELECT * REPLACE (strip(task_id) AS task_id, strip(rsrc_id) AS rsrc_id) FROM assignments_revised
), compared AS (
    SELECT CASE WHEN l.row_id IS NULL THEN 'removed' WHEN e.row_id IS NULL THEN 'added' ELSE 'common' END AS outcome,
        coalesce(e.task_id, l.task_id) AS task_id, coalesce(e.rsrc_id, l.rsrc_id) AS rsrc_id,
        e.row_id AS row_id_before, e.proj_id AS proj_id_before, e.task__status_code AS task__status_code_before,
        e.rsrc_type AS rsrc_type_before, e.target_cost AS target_cost_before, e.target_qty AS target_qty_before,
        e.act_qty AS act_qty_before, e.remain_qty AS remain_qty_before, e.user_field_130 AS user_field_130_before,
        role_id, acct_id, rsrc__rsrc_name, act_cost, remain_cost, user_field_131, delete_record_flag,
        start_date, end_date,
        l.row_id AS row_id_after, l.proj_id AS proj_id_after, l.task__status_code AS task__status_code_after,
        l.rsrc_type AS rsrc_type_after, l.target_cost AS target_cost_after, l.target_qty AS target_qty_after,
        l.act_qty AS act_qty_after, l.remain_qty AS remain_qty_after, l.user_field_130 AS user_field_130_after,
        revision_note
    FROM earlier e
    FULL JOIN later l ON l.task_id IS NOT DISTINCT FROM e.task_id AND l.rsrc_id IS NOT DISTINCT FROM e.rsrc_id
)
