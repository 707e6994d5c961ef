WITH entries AS (
    SELECT proj_id, resource_id, act_units AS earned, 0 AS spent FROM demand_z
    UNION ALL
    SELECT proj_id, rsrc_id, 0, act_qty FROM assigned WHERE kind IN ('labor', 'nonlabor')
)
SELECT ['detail', 'project', 'resource', 'total'][grouping(proj_id, resource_id) + 1] AS level, proj_id, resource_id,
    coalesce(sum(earned), 0) AS earned_units, coalesce(sum(spent), 0) AS spent_units,
    if(spent_units > 1e-6, earned_units / spent_units, NULL) AS productivity
FROM entries GROUP BY CUBE (proj_id, resource_id)
