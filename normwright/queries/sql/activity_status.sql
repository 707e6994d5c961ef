SELECT a.task_id, status, min(row_id) FILTER (task__status_code IS NOT NULL) AS status_row_id,
    count(*) AS assignment_rows, count(*) FILTER (task__status_code <> status) AS disagreeing_rows
FROM assigned a JOIN statuses s ON s.task_id IS NOT DISTINCT FROM a.task_id
GROUP BY ALL
