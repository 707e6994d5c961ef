SELECT task_id, item AS boq_item, list_sort(list_distinct(list(unit))) AS units, count(*) AS material_rows,
    count(*) - count(unit) AS unknown_unit_rows, coalesce(sum(target_qty), 0) AS target_qty
FROM assigned LEFT JOIN resource_catalog USING (rsrc_id)
WHERE kind = 'material' GROUP BY ALL HAVING count(DISTINCT unit) > 1
