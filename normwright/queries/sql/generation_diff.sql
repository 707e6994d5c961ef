WITH both_sides AS (
    SELECT task_id, rsrc_id, true AS existed, target_qty AS old_units,
        if(kind = 'nonlabor', target_qty_mat * norm, target_qty) AS new_units
    FROM based
    UNION ALL
    SELECT task_id, n.resource_id, false, NULL, target_qty_mat * r.norm
    FROM based b
    JOIN norms n ON n.boq_item IS NOT DISTINCT FROM b.item
    JOIN rates r ON r.boq_item IS NOT DISTINCT FROM n.boq_item AND r.resource_id IS NOT DISTINCT FROM n.resource_id
)
SELECT task_id, rsrc_id, if(bool_or(existed), 'multiplied', 'added') AS outcome,
    count(*) FILTER (existed) AS rows_before, count(*) AS rows_after,
    coalesce(sum(old_units), 0) AS units_before, coalesce(sum(new_units), 0) AS units_after
FROM both_sides GROUP BY task_id, rsrc_id HAVING rows_after > rows_before
