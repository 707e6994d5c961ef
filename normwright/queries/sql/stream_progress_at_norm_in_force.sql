SELECT report_id, resource_id, p.boq_item, worked_at, revision_id, qty, norm, qty * norm AS earned_units
FROM reports p
JOIN (SELECT * FROM rates UNION ALL BY NAME SELECT * FROM revisions) v ON v.boq_item IS NOT DISTINCT FROM p.boq_item
WHERE effective_at IS NULL OR effective_at <= worked_at
WINDOW newest_first AS (PARTITION BY report_id, resource_id ORDER BY effective_at DESC NULLS LAST, revision_id DESC)
QUALIFY row_number() OVER newest_first = 1
