WITH material AS (
    SELECT row_id, a.task_id, strip(status) AS status, target_qty, act_qty, remain_qty
    FROM assigned a JOIN statuses s ON s.task_id IS NOT DISTINCT FROM a.task_id WHERE kind = 'material'
)
SELECT row_id, rule, task_id, status, target_qty, act_qty, remain_qty FROM (
    SELECT 'negative_quantity' AS rule, * FROM material WHERE target_qty < 0 OR act_qty < 0 OR remain_qty < 0
    UNION ALL SELECT 'actual_before_start', * FROM material WHERE status = 'Not Started' AND act_qty > 0
    UNION ALL SELECT 'remaining_after_finish', * FROM material WHERE status = 'Completed' AND remain_qty > 0
)
