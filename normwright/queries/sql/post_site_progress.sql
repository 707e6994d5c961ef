WITH stored AS (
    SELECT * REPLACE (
        coalesce(target_qty, 0) AS target_qty, coalesce(act_qty, 0) AS act_qty, coalesce(remain_qty, 0) AS remain_qty)
    FROM assigned
), reported AS (
    SELECT proj_id, task_id, boq_item, sum(qty) AS qty FROM reports GROUP BY ALL
), shared AS (
    SELECT s.*, r.qty IS NOT NULL AND bool_or(kind = 'material') OVER work AS is_posted,
        sum(greatest(target_qty, 0)) FILTER (kind = 'material') OVER work AS budget,
        CASE WHEN kind != 'material' THEN NULL WHEN budget > 0 THEN r.qty * greatest(target_qty, 0) / budget
            ELSE r.qty / count(*) FILTER (kind = 'material') OVER work END AS posted_qty
    FROM stored s
    LEFT JOIN reported r
        ON r.proj_id = s.proj_id AND r.task_id IS NOT DISTINCT FROM s.task_id AND r.boq_item IS NOT DISTINCT FROM s.item
    WINDOW work AS (PARTITION BY s.proj_id, s.task_id, s.item)
), moved AS (
    SELECT *, act_qty + posted_qty AS new_act,
        if(remain_qty - posted_qty < 0.000001, 0, remain_qty - posted_qty) AS new_remain,
        is_posted AND kind IN ('labor', 'nonlabor') AS is_derived
    FROM shared
)
SELECT m.row_id, proj_id, task_id, rsrc_id, rsrc_type, user_field_130, target_qty,
    if(is_derived, sum(new_act) OVER work * coalesce(norm, 0), coalesce(new_act, act_qty)) AS act_qty,
    if(is_derived, sum(new_remain) OVER work * coalesce(norm, 0), coalesce(new_remain, remain_qty)) AS remain_qty,
    posted_qty
FROM moved m
LEFT JOIN rates r ON r.boq_item IS NOT DISTINCT FROM m.item AND r.resource_id IS NOT DISTINCT FROM m.rsrc_id
WINDOW work AS (PARTITION BY proj_id, task_id, item)
