SELECT proj_id, CAST(worked_at AS DATE) AS work_day, resource_id, count(*) AS reports,
    count(*) FILTER (received_at > worked_at + INTERVAL 24 HOUR) AS late_reports, sum(qty * norm) AS earned_units
FROM reports p JOIN rates_z r ON r.boq_item IS NOT DISTINCT FROM p.boq_item
WHERE qty IS NOT NULL GROUP BY ALL
