WITH billed AS (
    SELECT strip(boq_item) AS boq_item, sum(contract_qty) AS contract_qty, true AS is_billed
    FROM boq_items WHERE boq_item IS NOT NULL GROUP BY ALL
), scheduled AS (
    SELECT item AS boq_item, sum(target_qty) AS scheduled_qty FROM totals WHERE item IS NOT NULL GROUP BY ALL
)
SELECT boq_item, contract_qty, scheduled_qty,
    CASE WHEN is_billed IS NULL THEN 'not_billed' WHEN scheduled_qty IS NULL THEN 'not_scheduled'
        WHEN contract_qty IS NULL THEN 'no_contract_qty'
        WHEN abs(scheduled_qty - contract_qty) <= 1e-6 + 0.01 * abs(contract_qty) THEN 'matched'
        WHEN scheduled_qty > contract_qty THEN 'over' ELSE 'under' END AS verdict
FROM billed FULL JOIN scheduled USING (boq_item)
