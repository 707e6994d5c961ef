SELECT row_id, task_id, user_field_130, rsrc_id, title(rsrc_type) AS rsrc_type
FROM assigned WHERE kind NOT IN ('material', 'labor', 'nonlabor')
