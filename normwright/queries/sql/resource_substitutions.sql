WITH old_set AS (
    SELECT task_id, item, rsrc_id FROM assigned WHERE kind IN ('labor', 'nonlabor') AND rsrc_id IS NOT NULL
), new_set AS (
    SELECT task_id, item, rsrc_id FROM reassigned WHERE kind IN ('labor', 'nonlabor') AND rsrc_id IS NOT NULL
), leavers AS (
    SELECT task_id, item, min(rsrc_id) AS old_rsrc_id FROM (FROM old_set EXCEPT FROM new_set)
    GROUP BY ALL HAVING count(*) = 1
), joiners AS (
    SELECT task_id, item, min(rsrc_id) AS new_rsrc_id FROM (FROM new_set EXCEPT FROM old_set)
    GROUP BY ALL HAVING count(*) = 1
)
SELECT old_rsrc_id, new_rsrc_id, count(*) AS substitutions, count(DISTINCT l.item) AS items
FROM leavers l JOIN joiners j ON j.task_id IS NOT DISTINCT FROM l.task_id AND j.item IS NOT DISTINCT FROM l.item
GROUP BY ALL
