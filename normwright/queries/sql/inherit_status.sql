SELECT row_id, a.task_id, task__status_code, status
FROM assigned a JOIN statuses s ON s.task_id IS NOT DISTINCT FROM a.task_id
