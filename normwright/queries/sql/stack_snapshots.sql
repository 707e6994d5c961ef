SELECT 'before' AS snapshot_name, * EXCLUDE (item, kind) FROM assigned
UNION ALL BY NAME
SELECT 'after' AS snapshot_name, * EXCLUDE (item, kind) FROM reassigned
