WITH timeline AS (
    SELECT boq_item, resource_id, NULL AS valid_from, norm FROM rates
    UNION ALL
    SELECT boq_item, resource_id, effective_at, arg_max_null(norm, revision_id) FROM revisions GROUP BY ALL
), starts AS (
    SELECT * FROM timeline
    WINDOW in_time AS (PARTITION BY boq_item, resource_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1 OR lag(norm) OVER in_time IS DISTINCT FROM norm
)
SELECT boq_item, resource_id, CAST(row_number() OVER by_start AS INT) AS version, norm, valid_from,
    lead(valid_from) OVER by_start AS valid_to
FROM starts WINDOW by_start AS (PARTITION BY boq_item, resource_id ORDER BY valid_from NULLS FIRST)
