WITH RECURSIVE members AS (
    SELECT strip(crew_id) AS crew_id, strip(member_id) AS member_id, coalesce(units, 0) AS units FROM crew_members
), passed (proj_id, resource_id, units, met) AS (
    SELECT proj_id, resource_id, sum(target_units), CAST([] AS VARCHAR[]) FROM demand_z GROUP BY proj_id, resource_id
    UNION ALL
    SELECT proj_id, member_id, p.units * m.units, list_append(met, crew_id)
    FROM passed p JOIN members m ON crew_id = resource_id WHERE NOT list_contains(met, crew_id)
)
SELECT proj_id, resource_id, sum(if(len(met) = 0, units, 0)) AS direct_units,
    sum(if(len(met) > 0, units, 0)) AS crew_units, sum(units) AS total_units
FROM passed ANTI JOIN members ON crew_id = resource_id GROUP BY ALL
