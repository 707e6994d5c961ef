WITH offers AS (
    SELECT task_id, resource_id AS rsrc_id, list_sort(list(DISTINCT item)) AS items
    FROM totals JOIN norms ON boq_item = item WHERE item <> '' GROUP BY ALL
)
SELECT row_id, task_id, rsrc_id, coalesce(items, []) AS candidates, if(len(items) = 1, items[1], NULL) AS suggested_item
FROM assigned LEFT JOIN offers USING (task_id, rsrc_id)
WHERE kind IN ('labor', 'nonlabor') AND coalesce(item, '') = ''
