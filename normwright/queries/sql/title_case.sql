SELECT row_id AS norm_row_id, resource_type, title(resource_type) AS titled_type FROM norms
