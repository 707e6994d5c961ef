"""Reports on the labor and equipment demand derived from material quantities, whether or not it is assigned yet.

Unparseable numbers are treated as 0. Duplicate norms are resolved by keeping the last row, regardless of its type.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from normwright.columns import (
    DERIVED_TYPES,
    RESOURCE_JOIN_KEY,
    TOLERANCE,
    QUANTITY_TO_UNITS_COLUMN,
)
from normwright.functions.sql import has_type, nan_to_null, sum_or_zero
from normwright.operators.cleaning import (
    clean_columns,
    filter_types,
    prepare_assignments,
    prepare_norms,
)
from normwright.operators.derivation import get_latest_norms, compute_resource_demand
from normwright.operators.frames import (
    with_columns,
    fill_zero,
    aggregate_by,
    union_widening,
)
from normwright.operators.hierarchy import compute_leaf_weights, compute_subtree_totals
from normwright.operators.joins import anti_join, join_on
from normwright.operators.ordering import top_n_per_group
from normwright.plans.norms import get_first_boq_lines

PROJECT_RESOURCE = ("proj_id", "resource_id")


def priced_resource_demand(
    assignments: DataFrame, norms: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute budgeted, actual and remaining units and costs per project and resource. Costs are null without a catalog price."""
    demand = aggregate_by(
        _demand(assignments, norms, by=["proj_id", "task_id"]),
        PROJECT_RESOURCE,
        activities="count(DISTINCT task_id)",
        **{units: sum_or_zero(units) for units in QUANTITY_TO_UNITS_COLUMN.values()},
    )
    costs = {
        units.replace("_units", "_cost"): nan_to_null(f"{units} * unit_price")
        for units in QUANTITY_TO_UNITS_COLUMN.values()
    }
    return with_columns(_with_unit_price(demand, catalog), **costs).drop("unit_price")


def top_demand_activities(
    assignments: DataFrame, norms: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` activities by remaining demand for each resource.

    Demand is rounded for ranking only, so that floating-point error cannot reorder tied activities.
    """
    demand = _demand(assignments, norms, by=["task_id"])
    per_activity = aggregate_by(
        demand, ["resource_id", "task_id"], remain_units=sum_or_zero("remain_units")
    )
    positive_demand = with_columns(
        per_activity, rounded="round(remain_units, 7)"
    ).filter("rounded > 0")
    ranked = top_n_per_group(
        positive_demand,
        ["resource_id"],
        ["rounded DESC", "task_id NULLS LAST"],
        top_n,
        "place",
    )
    return ranked.select("resource_id", "place", "task_id", "remain_units")


def compute_earned_and_spent_units(
    assignments: DataFrame, norms: DataFrame
) -> DataFrame:
    """Sum the units earned by installed material and the actual units spent, per project and resource."""
    earned = _demand(assignments, norms, by=["proj_id"]).select(
        *PROJECT_RESOURCE, "act_units"
    )
    actuals = filter_types(
        prepare_assignments(assignments), DERIVED_TYPES
    ).withColumnRenamed(*RESOURCE_JOIN_KEY)
    combined = union_widening(earned, actuals.select(*PROJECT_RESOURCE, "act_qty"))
    return aggregate_by(
        combined,
        PROJECT_RESOURCE,
        earned_units=sum_or_zero("act_units"),
        spent_units=sum_or_zero("act_qty"),
    )


def productivity_rollup(assignments: DataFrame, norms: DataFrame) -> DataFrame:
    """Compute productivity (earned / spent units) by project and resource, with subtotals for each and a grand total."""
    stack_args = "'detail', proj_id, resource_id, 'project', proj_id, NULL, 'resource', NULL, resource_id, 'total'"
    stacked = compute_earned_and_spent_units(assignments, norms).selectExpr(
        f"stack(4, {stack_args}) AS (level, proj_id, resource_id)",
        "earned_units",
        "spent_units",
    )
    # CUBE would omit the grand total row when nothing is earned or spent.
    grand_total_row = assignments.sparkSession.sql("SELECT 'total' AS level")
    totals = aggregate_by(
        union_widening(stacked, grand_total_row),
        ["level", *PROJECT_RESOURCE],
        earned_units=sum_or_zero("earned_units"),
        spent_units=sum_or_zero("spent_units"),
    )
    return with_columns(
        totals,
        productivity=nan_to_null(
            f"if(spent_units > {TOLERANCE}, earned_units / spent_units, NULL)"
        ),
    )


def earned_value_forecast(
    assignments: DataFrame, norms: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Forecast each project's labor and equipment cost at completion, assuming its cost performance to date continues.

    Derived and actual units are valued at catalog prices so that hours and machine shifts can be summed; resources
    without a price are only counted. `cost_index` is earned cost / spent cost. `forecast_cost` is the spent cost
    plus the remaining cost divided by that index, or by 1 if the index is null.
    """
    actuals = filter_types(
        prepare_assignments(assignments), DERIVED_TYPES
    ).withColumnRenamed(*RESOURCE_JOIN_KEY)
    combined = union_widening(
        _demand(assignments, norms, by=["proj_id"]).select(
            *PROJECT_RESOURCE, *QUANTITY_TO_UNITS_COLUMN.values()
        ),
        actuals.selectExpr(*PROJECT_RESOURCE, "act_qty AS spent_units"),
    )
    units_columns = {
        "budget": "target_units",
        "earned": "act_units",
        "spent": "spent_units",
        "remaining": "remain_units",
    }
    per_resource = aggregate_by(
        combined,
        PROJECT_RESOURCE,
        **{units: sum_or_zero(units) for units in units_columns.values()},
    )
    costs = aggregate_by(
        _with_unit_price(per_resource, catalog),
        ["proj_id"],
        unpriced_resources="count_if(unit_price IS NULL)",
        **{
            f"{name}_cost": sum_or_zero(f"{units} * unit_price")
            for name, units in units_columns.items()
        },
    )
    cost_index_expr = f"if(earned_cost > {TOLERANCE} AND spent_cost > {TOLERANCE}, earned_cost / spent_cost, NULL)"
    forecast_expr = "spent_cost + try_divide(remaining_cost, coalesce(cost_index, 1))"
    return with_columns(
        costs,
        cost_index=nan_to_null(cost_index_expr),
        forecast_cost=nan_to_null(forecast_expr),
    )


def boq_tree_rollup(
    items: DataFrame, assignments: DataFrame, norms: DataFrame
) -> DataFrame:
    """Roll up the line count and budgeted labor and equipment units over each BOQ line and its descendants.

    An item that appears on multiple lines is attributed to its first line only.
    """
    rates = get_latest_norms(
        prepare_norms(norms, zero_fill=True), keep=["norm", "resource_type"]
    )
    demand = compute_resource_demand(prepare_assignments(assignments), rates)
    unit_aggs = {
        f"{name}_units": sum_or_zero(
            "target_units", has_type(name, column="resource_type")
        )
        for name in DERIVED_TYPES
    }
    line_demand = join_on(
        get_first_boq_lines(items, []),
        aggregate_by(demand, ["boq_item"], **unit_aggs),
        ["boq_item"],
    )

    lines = items.selectExpr(
        "line_id AS node", "parent_id AS parent", "1L AS subtree_lines"
    )
    nodes = fill_zero(
        join_on(lines, line_demand, [("node", "line_id")], "left"), list(unit_aggs)
    )
    totals = compute_subtree_totals(nodes, ["subtree_lines", *unit_aggs])
    return totals.selectExpr(
        "node AS line_id",
        "subtree_lines",
        *(f"{nan_to_null(name)} AS {name}" for name in unit_aggs),
    )


def explode_crew_demand(
    assignments: DataFrame, norms: DataFrame, crew_members: DataFrame
) -> DataFrame:
    """Compute direct, crew-derived and total budgeted units per project and individual trade or machine.

    The crew hierarchy is flattened separately, so demand is expanded with one join regardless of nesting depth.
    """
    members = clean_columns(
        crew_members, ["crew_id", "member_id"], ["units"], zero_fill=True
    )
    edges = members.selectExpr(
        "crew_id AS parent", "member_id AS child", "units AS weight"
    )
    demand = aggregate_by(
        _demand(assignments, norms, by=["proj_id"]),
        PROJECT_RESOURCE,
        direct=sum_or_zero("target_units"),
    )

    crew_demand = join_on(
        demand, compute_leaf_weights(edges), [("resource_id", "root")]
    )
    combined = union_widening(
        anti_join(demand, edges, [("resource_id", "parent")]),
        crew_demand.selectExpr(
            "proj_id", "leaf AS resource_id", "direct * weight AS indirect"
        ),
    )
    totals = aggregate_by(
        combined,
        PROJECT_RESOURCE,
        direct_units=sum_or_zero("direct"),
        crew_units=sum_or_zero("indirect"),
    )
    return with_columns(totals, total_units=nan_to_null("direct_units + crew_units"))


def _with_unit_price(per_resource: DataFrame, catalog: DataFrame) -> DataFrame:
    return join_on(
        per_resource,
        catalog.select("rsrc_id", "unit_price"),
        [("resource_id", "rsrc_id")],
        "left",
    )


def _demand(assignments: DataFrame, norms: DataFrame, by: Sequence[str]) -> DataFrame:
    return compute_resource_demand(
        prepare_assignments(assignments),
        get_latest_norms(prepare_norms(norms, zero_fill=True)),
        by,
    )
