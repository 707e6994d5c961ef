SELECT row_id AS norm_row_id, n.boq_item, n.resource_id, resource_type,
    if(revision_id IS NULL, n.norm, v.norm) AS norm, remarks
FROM norms n
LEFT JOIN last_revisions v
    ON v.boq_item IS NOT DISTINCT FROM n.boq_item AND v.resource_id IS NOT DISTINCT FROM n.resource_id
