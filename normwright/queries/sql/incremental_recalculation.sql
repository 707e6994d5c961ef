WITH touched AS (
    SELECT task_id, item FROM assigned WHERE row_id IN (SELECT row_id FROM last_edits)
    UNION
    SELECT task_id, item FROM last_edits WHERE NOT deleted
)
SELECT e.row_id, e.task_id, e.item AS user_field_130, e.rsrc_id, coalesce(t.target_qty * norm, 0) AS target_qty,
    coalesce(t.act_qty * norm, 0) AS act_qty, coalesce(t.remain_qty * norm, 0) AS remain_qty
FROM edited e
JOIN touched x ON x.task_id IS NOT DISTINCT FROM e.task_id AND x.item IS NOT DISTINCT FROM e.item
LEFT JOIN edited_totals t ON t.task_id IS NOT DISTINCT FROM e.task_id AND t.item IS NOT DISTINCT FROM e.item
LEFT JOIN rates r ON r.boq_item IS NOT DISTINCT FROM e.item AND r.resource_id IS NOT DISTINCT FROM e.rsrc_id
WHERE kind IN ('labor', 'nonlabor')
