SELECT a.row_id, n.row_id AS norm_row_id, task_id, user_field_130, resource_id AS rsrc_id, 'Nonlabor' AS rsrc_type,
    '' AS task__status_code, 0e0 AS target_qty, 0e0 AS act_qty, 0e0 AS remain_qty, 0e0 AS target_cost, 0e0 AS act_cost,
    0e0 AS remain_cost, '' AS role_id, '' AS acct_id, '' AS rsrc__rsrc_name, '' AS user_field_131,
    '' AS delete_record_flag
FROM assigned a JOIN norms n ON boq_item IS NOT DISTINCT FROM item
