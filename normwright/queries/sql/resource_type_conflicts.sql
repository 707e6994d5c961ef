SELECT a.row_id, task_id, rsrc_id, user_field_130, rsrc_type AS assigned_type, valid_type AS norm_type,
    r.row_id AS norm_row_id
FROM assigned a JOIN valid_rates r ON boq_item IS NOT DISTINCT FROM item AND resource_id IS NOT DISTINCT FROM rsrc_id
WHERE kind <> lower(valid_type)
