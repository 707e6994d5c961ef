WITH own AS (
    SELECT row_id, task_id, item AS old_item, rsrc_id AS old_rsrc_id, target_qty
    FROM assigned WHERE kind IN ('labor', 'nonlabor')
), placed AS (
    SELECT o.*, 'missing_item' AS repair, min(boq_item) AS user_field_130, old_rsrc_id AS rsrc_id
    FROM own o JOIN totals t USING (task_id) JOIN norms ON boq_item = item AND resource_id = old_rsrc_id
    WHERE coalesce(old_item, '') = '' AND item <> '' GROUP BY ALL HAVING count(DISTINCT item) = 1
), readings AS (
    SELECT *, unnest([old_item, regexp_replace(old_item, '\.0$', '')]) AS boq_item
    FROM own ANTI JOIN norms ON boq_item = old_item AND resource_id = old_rsrc_id
    WHERE row_id NOT IN (SELECT row_id FROM placed)
), respelled AS (
    SELECT r.* EXCLUDE (boq_item), 'near_miss' AS repair, n.boq_item AS user_field_130, resource_id AS rsrc_id
    FROM readings r JOIN norms n ON n.boq_item = r.boq_item
    WHERE levenshtein(lower(old_rsrc_id), lower(resource_id)) <= 1
    WINDOW best_first AS (PARTITION BY r.row_id ORDER BY lower(old_rsrc_id) <> lower(resource_id), n.row_id DESC)
    QUALIFY row_number() OVER best_first = 1
)
SELECT e.*, t.target_qty * norm AS calc_target_qty
FROM (FROM placed UNION ALL FROM respelled) e
LEFT JOIN totals t ON t.task_id IS NOT DISTINCT FROM e.task_id AND item = user_field_130
JOIN rates ON boq_item = user_field_130 AND resource_id = rsrc_id
