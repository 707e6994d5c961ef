WITH material AS (
    SELECT proj_id, item, is_old, coalesce(target_qty, 0) AS qty,
        count(DISTINCT is_old) OVER (PARTITION BY task_id, item) = 1 AS one_sided
    FROM (SELECT true AS is_old, * FROM assigned UNION ALL BY NAME SELECT false AS is_old, * FROM reassigned)
    WHERE kind = 'material'
)
SELECT proj_id, resource_id, sum(if(is_old, qty * norm, 0)) AS units_before,
    sum(if(is_old, 0, qty * norm)) AS units_after, sum(if(is_old AND one_sided, qty * norm, 0)) AS dropped_units,
    sum(if(NOT is_old AND one_sided, qty * norm, 0)) AS new_units
FROM material JOIN rates_z ON boq_item IS NOT DISTINCT FROM item
GROUP BY ALL
