SELECT * EXCLUDE (item, kind) FROM assigned WHERE row_id NOT IN (SELECT row_id FROM last_edits)
UNION ALL BY NAME
SELECT e.* EXCLUDE (changed_at, received_at, item, kind, deleted), task__status_code, role_id, acct_id,
    rsrc__rsrc_name, target_cost, act_cost, remain_cost, user_field_131, start_date, end_date
FROM last_edits e LEFT JOIN assigned a ON a.row_id = e.row_id
WHERE NOT deleted
