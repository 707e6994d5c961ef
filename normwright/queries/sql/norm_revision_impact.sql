WITH material AS (
    SELECT item, count(DISTINCT task_id) AS activities, sum(remain_qty) AS remaining
    FROM assigned WHERE kind = 'material' GROUP BY ALL
), counted AS (
    SELECT boq_item, resource_id, count(*) AS revisions FROM revisions GROUP BY ALL
)
SELECT c.*, r.norm AS old_norm, v.norm AS new_norm, coalesce(activities, 0) AS activities,
    coalesce(remaining, 0) AS remaining_material, coalesce(remaining, 0) * r.norm AS old_units,
    coalesce(remaining, 0) * v.norm AS new_units
FROM counted c
JOIN last_revisions v ON v.boq_item IS NOT DISTINCT FROM c.boq_item AND v.resource_id IS NOT DISTINCT FROM c.resource_id
LEFT JOIN rates r ON r.boq_item IS NOT DISTINCT FROM c.boq_item AND r.resource_id IS NOT DISTINCT FROM c.resource_id
LEFT JOIN material m ON m.item IS NOT DISTINCT FROM c.boq_item
