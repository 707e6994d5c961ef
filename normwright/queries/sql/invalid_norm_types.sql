SELECT row_id, boq_item, resource_id, title(resource_type) AS resource_type FROM norms WHERE valid_type IS NULL
