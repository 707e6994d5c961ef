SELECT row_id, target_qty, act_qty, remain_qty FROM assigned
