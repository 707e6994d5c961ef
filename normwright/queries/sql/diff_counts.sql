SELECT outcome, count(DISTINCT (task_id, rsrc_id)) FILTER (c.outcome IS NOT NULL) AS key_count,
    count(c.outcome) AS row_count
FROM (VALUES ('removed'), ('added'), ('common')) outcomes (outcome) LEFT JOIN compared c USING (outcome)
GROUP BY ALL
