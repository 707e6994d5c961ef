SELECT row_id, coalesce(target_qty, 0) AS target_qty, coalesce(act_qty, 0) AS act_qty,
    coalesce(remain_qty, 0) AS remain_qty, coalesce(target_cost, 0) AS target_cost, coalesce(act_cost, 0) AS act_cost,
    coalesce(remain_cost, 0) AS remain_cost
FROM assigned
