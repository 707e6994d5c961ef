SELECT a.row_id, task_id, user_field_130, rsrc_id, n.row_id AS norm_row_id, resource_type, norm, remarks
FROM assigned a LEFT JOIN norms n ON boq_item IS NOT DISTINCT FROM item AND resource_id IS NOT DISTINCT FROM rsrc_id
WHERE kind = 'nonlabor'
