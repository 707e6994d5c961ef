WITH repeated AS (
    SELECT boq_item, resource_id, count(*) AS norm_rows, count(DISTINCT norm) AS distinct_norms,
        max(row_id) AS last_row_id, arg_max_null(norm, row_id) AS last_norm
    FROM norms GROUP BY ALL HAVING count(*) > 1
)
SELECT r.*, count(a.row_id) AS nonlabor_rows, count(DISTINCT a.proj_id) AS projects
FROM repeated r
LEFT JOIN assigned a
    ON a.item IS NOT DISTINCT FROM r.boq_item AND a.rsrc_id IS NOT DISTINCT FROM r.resource_id AND kind = 'nonlabor'
GROUP BY ALL
