WITH measured AS (
    SELECT row_id, boq_item, resource_id, unit, norm, count(*) FILTER (norm > 0) OVER alike AS peers,
        median(norm) FILTER (norm > 0) OVER alike AS median_norm
    FROM norms LEFT JOIN first_lines USING (boq_item) WHERE norm IS NOT NULL
    WINDOW alike AS (PARTITION BY resource_id, unit)
)
SELECT *, CASE WHEN norm <= 0 THEN 'not_positive' WHEN peers >= 3 AND round(norm / median_norm, 6) > 5 THEN 'high'
    WHEN peers >= 3 AND round(norm / median_norm, 6) < 0.2 THEN 'low' END AS reason
FROM measured WHERE reason IS NOT NULL
