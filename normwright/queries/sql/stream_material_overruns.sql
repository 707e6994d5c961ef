WITH running AS (
    SELECT p.task_id, boq_item, remain_qty AS remaining_qty, report_id, worked_at,
        sum(coalesce(qty, 0)) OVER (same_work ORDER BY worked_at, report_id) AS qty_at_alert,
        sum(coalesce(qty, 0)) OVER same_work AS reported_qty
    FROM reports p JOIN totals t ON t.task_id IS NOT DISTINCT FROM p.task_id AND item IS NOT DISTINCT FROM boq_item
    WINDOW same_work AS (PARTITION BY p.task_id, boq_item)
)
SELECT * FROM running WHERE qty_at_alert - remaining_qty > 1e-6
QUALIFY row_number() OVER (PARTITION BY task_id, boq_item ORDER BY worked_at, report_id) = 1
