WITH ambiguous AS (
    SELECT a.proj_id FROM assigned a
    JOIN norms n ON n.boq_item IS NOT DISTINCT FROM a.item AND n.resource_id IS NOT DISTINCT FROM a.rsrc_id
    WHERE kind = 'nonlabor' GROUP BY a.proj_id, a.row_id HAVING count(*) > 1
), marked AS (
    SELECT *, proj_id IN (SELECT proj_id FROM ambiguous) AS refused FROM based
)
SELECT * EXCLUDE (item, kind, target_qty_mat, act_qty_mat, remain_qty_mat, norm, rate_row_id) REPLACE (
    if(kind = 'nonlabor' AND NOT refused, target_qty_mat * norm, target_qty) AS target_qty,
    if(kind = 'nonlabor' AND NOT refused, act_qty_mat * norm, act_qty) AS act_qty,
    if(kind = 'nonlabor' AND NOT refused, remain_qty_mat * norm, remain_qty) AS remain_qty)
FROM marked
