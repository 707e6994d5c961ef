WITH versions AS (
    SELECT 'base' AS version, * FROM assigned
    UNION ALL BY NAME SELECT 'edited' AS version, * FROM assigned WHERE row_id NOT IN (SELECT row_id FROM last_edits)
    UNION ALL BY NAME SELECT 'edited' AS version, * FROM last_edits WHERE NOT deleted
    UNION ALL BY NAME SELECT 'revised' AS version, * FROM reassigned
), summed AS (
    SELECT proj_id, task_id, user_field_130, rsrc_id, version,
        [coalesce(sum(target_qty), 0), coalesce(sum(act_qty), 0), coalesce(sum(remain_qty), 0)] AS sums
    FROM versions GROUP BY ALL
), aligned AS (
    SELECT proj_id, task_id, user_field_130, rsrc_id, any_value(sums) FILTER (version = 'base') AS b,
        any_value(sums) FILTER (version = 'edited') AS e, any_value(sums) FILTER (version = 'revised') AS r
    FROM summed GROUP BY ALL
), judged AS (
    SELECT *,
        coalesce(list_max([abs(b[n] - e[n]) FOR n IN [1, 2, 3]]) <= 0.000001, b IS NULL AND e IS NULL) AS unedited,
        coalesce(list_max([abs(b[n] - r[n]) FOR n IN [1, 2, 3]]) <= 0.000001, b IS NULL AND r IS NULL) AS unrevised,
        coalesce(list_max([abs(e[n] - r[n]) FOR n IN [1, 2, 3]]) <= 0.000001, e IS NULL AND r IS NULL) AS alike,
        CASE WHEN unedited AND unrevised THEN 'unchanged' WHEN unrevised THEN 'edited' WHEN unedited THEN 'revised'
            WHEN alike THEN 'agreed' ELSE 'conflict' END AS outcome,
        CASE outcome WHEN 'edited' THEN e WHEN 'conflict' THEN NULL ELSE r END AS chosen
    FROM aligned
)
SELECT proj_id, task_id, user_field_130, rsrc_id, outcome,
    chosen[1] AS target_qty, chosen[2] AS act_qty, chosen[3] AS remain_qty
FROM judged
