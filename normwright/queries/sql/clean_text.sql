SELECT row_id, task_id, rsrc_id, rsrc_type, user_field_130 FROM assigned
