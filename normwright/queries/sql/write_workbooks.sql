WITH markers AS (
    SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A',
        'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS blanks
), placed AS (
    SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS place FROM norms
)
SELECT CAST(place // 50000 + 1 AS INT) AS part, place % 50000 + 2 AS sheet_row, row_id AS norm_row_id,
    if(boq_item IN blanks, NULL, boq_item) AS boq_item, if(resource_id IN blanks, NULL, resource_id) AS resource_id,
    if(resource_type IN blanks, NULL, resource_type) AS resource_type, norm,
    if(remarks IN blanks, NULL, remarks) AS remarks
FROM placed, markers
