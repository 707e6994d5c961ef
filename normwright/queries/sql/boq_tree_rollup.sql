WITH RECURSIVE below (heading, line_id) AS (
    SELECT line_id, line_id FROM boq_items
    UNION
    SELECT heading, i.line_id FROM below b JOIN boq_items i ON i.parent_id = b.line_id
), line_units AS (
    SELECT line_id, sum(target_qty * norm) FILTER (valid_type = 'Labor') AS labor,
        sum(target_qty * norm) FILTER (valid_type = 'Nonlabor') AS nonlabor
    FROM first_lines JOIN rates USING (boq_item) JOIN totals ON item = boq_item GROUP BY ALL
)
SELECT heading AS line_id, count(*) AS subtree_lines, coalesce(sum(labor), 0) AS labor_units,
    coalesce(sum(nonlabor), 0) AS nonlabor_units
FROM below LEFT JOIN line_units USING (line_id) GROUP BY heading
