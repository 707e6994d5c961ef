WITH per_activity AS (
    SELECT resource_id, task_id, sum(remain_units) AS remain_units FROM demand_z GROUP BY ALL
)
SELECT resource_id,
    CAST(row_number() OVER (PARTITION BY resource_id ORDER BY round(remain_units, 7) DESC, task_id NULLS LAST) AS INT)
        AS place,
    task_id, remain_units
FROM per_activity WHERE round(remain_units, 7) > 0 QUALIFY place <= 10
