SELECT row_id, rsrc_type, lower(rsrc_type) AS folded_type FROM assigned
