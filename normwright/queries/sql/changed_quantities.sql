WITH old_sums AS (
    SELECT task_id, rsrc_id, [sum(target_qty), sum(act_qty), sum(remain_qty)] AS sums FROM assigned GROUP BY ALL
), new_sums AS (
    SELECT task_id, rsrc_id, [sum(target_qty), sum(act_qty), sum(remain_qty)] AS sums FROM reassigned GROUP BY ALL
), measures AS (
    SELECT o.task_id, o.rsrc_id, unnest(['target_qty', 'act_qty', 'remain_qty']) AS measure,
        unnest(o.sums) AS value_before, unnest(n.sums) AS value_after
    FROM old_sums o
    JOIN new_sums n ON n.task_id IS NOT DISTINCT FROM o.task_id AND n.rsrc_id IS NOT DISTINCT FROM o.rsrc_id
)
SELECT * FROM measures WHERE abs(value_before - value_after) > 1e-6 OR (value_before IS NULL) <> (value_after IS NULL)
