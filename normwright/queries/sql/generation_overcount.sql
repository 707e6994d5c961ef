WITH made AS (
    SELECT b.item, b.task_id, n.resource_id, b.row_id, n.row_id AS norm_row_id,
        coalesce(target_qty_mat, 0) * r.norm AS units,
        row_number() OVER (PARTITION BY b.item, b.task_id, n.resource_id) = 1 AS needed
    FROM based b
    JOIN norms n ON n.boq_item IS NOT DISTINCT FROM b.item
    JOIN rates_z r ON r.boq_item IS NOT DISTINCT FROM n.boq_item AND r.resource_id IS NOT DISTINCT FROM n.resource_id
)
SELECT item AS boq_item, count(DISTINCT row_id) AS assignment_rows, count(DISTINCT norm_row_id) AS norm_rows,
    count(*) AS generated_rows, count(*) FILTER (needed) AS needed_rows, sum(units) AS generated_units,
    sum(units) FILTER (needed) AS needed_units
FROM made GROUP BY ALL
