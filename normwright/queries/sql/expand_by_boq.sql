SELECT a.row_id, task_id, user_field_130, n.row_id AS norm_row_id, resource_id, resource_type, norm
FROM assigned a JOIN norms n ON boq_item IS NOT DISTINCT FROM item
