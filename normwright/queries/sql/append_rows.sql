SELECT * FROM boq_norms UNION ALL BY NAME SELECT boq_item, resource_id, resource_type, norm FROM norm_revisions
