WITH used AS (
    SELECT DISTINCT item, rsrc_id, true AS is_used FROM assigned
), entries AS (
    SELECT item AS boq_item, kind, target_qty FROM assigned
    UNION ALL BY NAME
    SELECT boq_item, row_id AS norm_row_id, norm, is_used FROM rates
    LEFT JOIN used ON item IS NOT DISTINCT FROM boq_item AND rsrc_id IS NOT DISTINCT FROM resource_id
)
SELECT boq_item, count(*) FILTER (kind = 'material') AS material_rows,
    coalesce(sum(target_qty) FILTER (kind = 'material'), 0) AS material_qty, count(norm_row_id) AS norm_resources,
    count(norm) AS usable_norms, count(norm_row_id) - count(is_used) AS unassigned_norms,
    CASE WHEN material_rows = 0 THEN 'no_material' WHEN usable_norms = 0 THEN 'no_norms'
        WHEN usable_norms < norm_resources THEN 'incomplete' ELSE 'covered' END AS verdict
FROM entries GROUP BY boq_item
