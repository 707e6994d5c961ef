WITH completed AS (
    SELECT task_id, item, rsrc_id, kind, target_qty FROM edited
    UNION ALL
    SELECT t.task_id, t.item, r.resource_id, lower(r.resource_type), 0
    FROM edited_totals t
    JOIN revised_rates r ON r.boq_item IS NOT DISTINCT FROM t.item
    ANTI JOIN edited e ON e.task_id IS NOT DISTINCT FROM t.task_id AND e.item IS NOT DISTINCT FROM t.item
        AND e.rsrc_id IS NOT DISTINCT FROM r.resource_id
), both_sides AS (
    SELECT c.task_id, c.rsrc_id, true AS in_result,
        if(kind IN ('labor', 'nonlabor'), t.target_qty * norm, c.target_qty) AS units
    FROM completed c
    LEFT JOIN edited_totals t ON t.task_id IS NOT DISTINCT FROM c.task_id AND t.item IS NOT DISTINCT FROM c.item
    LEFT JOIN revised_rates r
        ON r.boq_item IS NOT DISTINCT FROM c.item AND r.resource_id IS NOT DISTINCT FROM c.rsrc_id
    UNION ALL
    SELECT task_id, rsrc_id, false, NULL FROM assigned
), pairs AS (
    SELECT rsrc_id, count(*) FILTER (in_result) AS now, count(*) FILTER (NOT in_result) AS formerly, sum(units) AS units
    FROM both_sides GROUP BY task_id, rsrc_id
)
SELECT rsrc_id, CAST(sum(now) AS BIGINT) AS result_rows, coalesce(sum(units), 0) AS target_units,
    CAST(sum(if(now = 0, formerly, 0)) AS BIGINT) AS removed_rows,
    CAST(sum(if(formerly = 0, now, 0)) AS BIGINT) AS added_rows
FROM pairs GROUP BY ALL
