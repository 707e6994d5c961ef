SELECT row_id, task_id, user_field_130, rsrc_id,
    row_number() OVER (ORDER BY item NULLS FIRST, task_id NULLS FIRST, row_id) AS position
FROM assigned
