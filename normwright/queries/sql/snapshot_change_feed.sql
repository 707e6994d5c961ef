WITH both_sides AS (
    SELECT *, false AS is_after FROM assigned UNION ALL BY NAME SELECT *, true AS is_after FROM reassigned
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY proj_id, task_id, rsrc_id, item, kind, rsrc_type IS NULL, target_qty, act_qty, remain_qty, is_after
        ORDER BY row_id) AS copy
    FROM both_sides
), differing AS (
    SELECT * FROM numbered
    QUALIFY count(*) OVER (
        PARTITION BY proj_id, task_id, rsrc_id, item, kind, rsrc_type IS NULL, target_qty, act_qty, remain_qty, copy
    ) = 1
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY proj_id, task_id, rsrc_id, is_after ORDER BY row_id) AS place
    FROM differing
)
SELECT CASE WHEN count(*) OVER pair = 2 THEN 'update' WHEN is_after THEN 'insert' ELSE 'delete' END AS action,
    max(row_id) FILTER (NOT is_after) OVER pair AS row_id_before, if(is_after, row_id, NULL) AS row_id_after,
    proj_id, task_id, rsrc_id, rsrc_type, user_field_130, target_qty, act_qty, remain_qty
FROM placed
WINDOW pair AS (PARTITION BY proj_id, task_id, rsrc_id, place)
QUALIFY is_after = max(is_after) OVER pair
