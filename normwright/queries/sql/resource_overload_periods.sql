WITH daily AS (
    SELECT proj_id, resource_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS work_day,
        target_units / (last_day - first_day + 1) AS units
    FROM demand_z WHERE first_day <= last_day
), overloaded AS (
    SELECT proj_id, resource_id, work_day, sum(units) AS day_units,
        work_day - CAST(row_number() OVER (PARTITION BY proj_id, resource_id ORDER BY work_day) AS INT) AS run
    FROM daily JOIN resource_catalog ON rsrc_id = resource_id
    GROUP BY proj_id, resource_id, work_day HAVING day_units - min(max_units_per_day) > 1e-6
)
SELECT proj_id, resource_id, min(work_day) AS first_day, max(work_day) AS last_day, max(day_units) AS peak_units,
    sum(day_units) AS total_units
FROM overloaded GROUP BY proj_id, resource_id, run
