WITH cell_texts AS (
    SELECT row_id, 'target_qty' AS column_name, target_qty AS raw_text FROM assignments
    UNION ALL SELECT row_id, 'act_qty', act_qty FROM assignments
    UNION ALL SELECT row_id, 'remain_qty', remain_qty FROM assignments
    UNION ALL SELECT row_id, 'norm', norm FROM boq_norms
)
SELECT column_name, raw_text, count(*) AS cells, min(row_id) AS first_row_id
FROM cell_texts WHERE number(raw_text) IS NULL GROUP BY ALL
