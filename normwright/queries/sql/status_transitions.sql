WITH old_status AS (
    SELECT proj_id, task_id, coalesce(arg_min(strip(task__status_code), row_id), '(none)') AS status
    FROM assigned GROUP BY ALL
), new_status AS (
    SELECT proj_id, task_id, coalesce(arg_min(strip(task__status_code), row_id), '(none)') AS status
    FROM reassigned GROUP BY ALL
), moves AS (
    SELECT coalesce(o.proj_id, n.proj_id) AS proj_id, coalesce(o.status, '(absent)') AS status_before,
        coalesce(n.status, '(absent)') AS status_after, count(*) AS activities
    FROM old_status o FULL JOIN new_status n ON n.proj_id = o.proj_id AND n.task_id IS NOT DISTINCT FROM o.task_id
    GROUP BY ALL
)
SELECT *, status_before = 'Completed' AND status_after IN ('In Progress', 'Not Started')
    OR status_before = 'In Progress' AND status_after = 'Not Started' AS backward
FROM moves
