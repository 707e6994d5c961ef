WITH item_rates AS (
    SELECT boq_item AS item, sum(norm) AS rate FROM rates_z GROUP BY ALL
), earning AS (
    SELECT proj_id, report_id, date_trunc('week', worked_at) AS monday, qty * rate AS units
    FROM reports LEFT JOIN item_rates ON item IS NOT DISTINCT FROM boq_item
), calendar AS (
    SELECT proj_id, unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY)) AS monday
    FROM earning GROUP BY proj_id
), weekly AS (
    SELECT proj_id, CAST(monday AS DATE) AS week_start, count(report_id) AS reports,
        coalesce(sum(units), 0) AS earned_units
    FROM calendar LEFT JOIN earning USING (proj_id, monday) GROUP BY ALL
), plans AS (
    SELECT proj_id, sum(remain_units) AS planned FROM demand_z GROUP BY ALL
)
SELECT w.*, sum(earned_units) OVER (PARTITION BY proj_id ORDER BY week_start) AS cumulative_units,
    coalesce(planned, 0) AS planned_units, if(planned > 1e-6, cumulative_units / planned, NULL) AS share_done
FROM weekly w LEFT JOIN plans USING (proj_id)
