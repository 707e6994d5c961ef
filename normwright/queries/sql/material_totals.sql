SELECT task_id, item AS boq_item, material_rows, target_qty, act_qty, remain_qty FROM totals
