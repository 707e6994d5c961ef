WITH daily AS (
    SELECT resource_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS work_day,
        target_units / (last_day - first_day + 1) AS units
    FROM demand_z WHERE first_day <= last_day
    UNION ALL
    SELECT resource_id, NULL, target_units FROM demand_z WHERE (first_day <= last_day) IS NOT TRUE
), monthly AS (
    SELECT resource_id, CAST(date_trunc('month', work_day) AS DATE) AS month_start, sum(units) AS units
    FROM daily GROUP BY ALL
)
SELECT *, if(month_start IS NULL, NULL, sum(units) OVER (PARTITION BY resource_id ORDER BY month_start NULLS LAST))
    AS cumulative_units
FROM monthly
