SELECT proj_id, resource_id, count(DISTINCT task_id) AS activities, sum(target_units) AS target_units,
    sum(act_units) AS act_units, sum(remain_units) AS remain_units, sum(target_units * unit_price) AS target_cost,
    sum(act_units * unit_price) AS act_cost, sum(remain_units * unit_price) AS remain_cost
FROM demand_z LEFT JOIN resource_catalog ON rsrc_id = resource_id
GROUP BY ALL
