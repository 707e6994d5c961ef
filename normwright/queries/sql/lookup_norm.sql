SELECT row_id, task_id, user_field_130, rsrc_id, norm FROM based WHERE kind = 'nonlabor'
