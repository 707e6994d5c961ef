SELECT row_id, change_id, changed_at, deleted, changes, proj_id, task_id, rsrc_id, rsrc_type, user_field_130,
    target_qty, act_qty, remain_qty
FROM last_edits JOIN (SELECT row_id, count(*) AS changes FROM edits GROUP BY ALL) USING (row_id)
