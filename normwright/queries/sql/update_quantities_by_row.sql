WITH winners AS (
    SELECT * FROM edits WHERE NOT deleted
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT a.row_id, a.task_id, a.rsrc_id, if(change_id IS NULL, a.target_qty, w.target_qty) AS target_qty,
    if(change_id IS NULL, a.act_qty, w.act_qty) AS act_qty,
    if(change_id IS NULL, a.remain_qty, w.remain_qty) AS remain_qty, change_id
FROM assigned a LEFT JOIN winners w USING (row_id)
