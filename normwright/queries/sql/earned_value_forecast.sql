WITH entries AS (
    SELECT * FROM demand_z
    UNION ALL BY NAME
    SELECT proj_id, rsrc_id AS resource_id, act_qty FROM assigned WHERE kind IN ('labor', 'nonlabor')
)
SELECT proj_id, count(DISTINCT [resource_id]) FILTER (unit_price IS NULL) AS unpriced_resources,
    coalesce(sum(target_units * unit_price), 0) AS budget_cost, coalesce(sum(act_units * unit_price), 0) AS earned_cost,
    coalesce(sum(act_qty * unit_price), 0) AS spent_cost, coalesce(sum(remain_units * unit_price), 0) AS remaining_cost,
    if(earned_cost > 1e-6 AND spent_cost > 1e-6, earned_cost / spent_cost, NULL) AS cost_index,
    spent_cost + remaining_cost / coalesce(cost_index, 1) AS forecast_cost
FROM entries LEFT JOIN resource_catalog ON rsrc_id = resource_id
GROUP BY proj_id
