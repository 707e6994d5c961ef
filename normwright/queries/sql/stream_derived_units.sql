SELECT task_id, boq_item, resource_id, target_qty * norm AS target_units, act_qty * norm AS act_units,
    remain_qty * norm AS remain_units
FROM edited_totals JOIN rates_z ON boq_item IS NOT DISTINCT FROM item
