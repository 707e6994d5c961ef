WITH one_sided AS (
    SELECT proj_id, task_id, min(side) AS side, list_sort(list((rsrc_id, item, target_qty))) AS content
    FROM (SELECT 'gone' AS side, * FROM assigned UNION ALL BY NAME SELECT 'new' AS side, * FROM reassigned)
    WHERE task_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT side) = 1
), unrivalled AS (
    SELECT * FROM one_sided QUALIFY count(*) OVER (PARTITION BY proj_id, side, content) = 1
)
SELECT proj_id, g.task_id AS old_task_id, n.task_id AS new_task_id, len(g.content) AS assignment_rows
FROM unrivalled g JOIN unrivalled n USING (proj_id)
WHERE g.side = 'gone' AND n.side = 'new' AND g.content IS NOT DISTINCT FROM n.content
