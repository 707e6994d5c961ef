WITH unmatched AS (
    SELECT item, rsrc_id, count(*) AS assignment_rows
    FROM assigned ANTI JOIN norms ON boq_item = item AND resource_id = rsrc_id
    WHERE kind IN ('labor', 'nonlabor') AND item IS NOT NULL AND rsrc_id IS NOT NULL GROUP BY ALL
), readings AS (
    SELECT *, item AS boq_item FROM unmatched
    UNION ALL SELECT *, item[:-3] FROM unmatched WHERE item LIKE '%.0'
)
SELECT item AS user_field_130, rsrc_id, assignment_rows, boq_item AS suggested_item, resource_id AS suggested_resource,
    row_id AS norm_row_id, CAST(levenshtein(lower(rsrc_id), lower(resource_id)) AS INT) AS distance
FROM readings JOIN norms USING (boq_item)
WHERE distance <= 1
QUALIFY row_number() OVER (PARTITION BY item, rsrc_id ORDER BY distance, row_id DESC) = 1
