SELECT a.proj_id, n.boq_item, n.resource_id, count(DISTINCT n.row_id) AS norm_rows,
    count(DISTINCT a.row_id) AS equipment_rows
FROM assigned a JOIN norms n ON n.boq_item IS NOT DISTINCT FROM a.item AND n.resource_id IS NOT DISTINCT FROM a.rsrc_id
WHERE kind = 'nonlabor'
GROUP BY ALL HAVING norm_rows > 1
