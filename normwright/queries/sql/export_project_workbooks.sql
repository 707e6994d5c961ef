WITH markers AS (
    SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A',
        'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS blanks
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY proj_id ORDER BY row_id) - 1 AS place FROM assigned
)
SELECT proj_id, CAST(place // 1048575 + 1 AS INT) AS workbook_no, place % 1048575 + 2 AS sheet_row,
    if(task_id IN blanks, NULL, task_id) AS task_id,
    if(rsrc_id IN blanks, NULL, rsrc_id) AS rsrc_id,
    if(rsrc_type IN blanks, NULL, rsrc_type) AS rsrc_type,
    if(task__status_code IN blanks, NULL, task__status_code) AS task__status_code,
    if(user_field_130 IN blanks, NULL, user_field_130) AS user_field_130,
    if(user_field_131 IN blanks, NULL, user_field_131) AS user_field_131,
    target_cost, target_qty, act_qty, remain_qty
FROM placed, markers
