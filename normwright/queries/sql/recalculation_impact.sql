SELECT proj_id, rsrc_id, count(*) AS equipment_rows,
    count(*) FILTER (target_qty IS NOT NULL AND target_qty_mat * norm IS NULL) AS blanked_rows,
    count(*) FILTER (target_qty IS NULL AND target_qty_mat * norm IS NOT NULL) AS filled_rows,
    count(*) FILTER (abs(target_qty_mat * norm - target_qty) > 1e-8) AS changed_rows,
    coalesce(sum(target_qty), 0) AS old_units, coalesce(sum(target_qty_mat * norm), 0) AS new_units
FROM based WHERE kind = 'nonlabor' GROUP BY ALL
