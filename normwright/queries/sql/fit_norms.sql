WITH observed AS (
    SELECT item, rsrc_id, norm, act_qty_mat AS x, sum(act_qty) AS y
    FROM based WHERE kind IN ('labor', 'nonlabor') GROUP BY task_id, item, rsrc_id, norm, act_qty_mat
)
SELECT item AS boq_item, rsrc_id AS resource_id, count(*) AS observations, sum(x * y) / sum(x * x) AS fitted_norm,
    sum(x * y) ** 2 / (sum(x * x) * sum(y * y)) AS fit_quality, norm AS boq_norm
FROM observed WHERE x > 1e-6 AND y > 1e-6 GROUP BY ALL HAVING count(*) >= 3
