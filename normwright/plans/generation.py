"""Tools for the row fan-out of assignment generation: preview its impact, avoid duplicates, or deduplicate afterwards."""

from pyspark.sql import DataFrame

from normwright.columns import (
    DERIVED_TYPES,
    KEY_TEXT_COLUMNS,
    LABOR,
    MATERIAL,
    NONLABOR,
    NORM_KEY,
    QUANTITY_COLUMNS,
    SNAPSHOT_KEY,
    STATUS_COLUMN,
    ITEM_JOIN_KEY,
    NORM_JOIN_KEYS,
    QUANTITY_TO_UNITS_COLUMN,
    WORK_KEY,
)
from normwright.functions.sql import has_type, nan_to_null, sum_or_zero
from normwright.operators.cleaning import (
    filter_type,
    prepare_assignments,
    prepare_norms,
    split_by_norm_type,
)
from normwright.operators.derivation import (
    apply_norms,
    get_latest_norms,
    get_material_rows,
    aggregate_material_totals,
)
from normwright.operators.frames import with_columns, aggregate_by, union_widening
from normwright.operators.generation import first_status, inherit_status
from normwright.operators.joins import anti_join, join_on, join_salted
from normwright.operators.skew import sample_hot_values
from normwright.operators.updates import get_latest_by_key
from normwright.plans.workflows import require_workflow_columns

# Key columns of a missing assignment, also used as the sort order when appending new rows.
NEW_ROW_ORDER = ("task_id", "user_field_130", "rsrc_id")


def missing_resources(assignments: DataFrame, norms: DataFrame) -> DataFrame:
    """Return one row for each labor or equipment assignment that the material requires but that does not exist yet.

    New rows inherit the norm's type, the first material row's project and the activity's first status. Appending them
    is idempotent: a second run returns no rows.
    """
    require_workflow_columns(
        assignments,
        norms,
        ["row_id", "proj_id", STATUS_COLUMN],
        ["row_id", "resource_type"],
    )
    valid_norms, _ = split_by_norm_type(prepare_norms(norms, zero_fill=True))
    rates = get_latest_norms(valid_norms, keep=["norm", "resource_type"])
    return compute_unassigned_demand(
        prepare_assignments(assignments, zero_fill=True), rates
    )


def compute_unassigned_demand(assignments: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute `missing_resources` from prepared assignments and one rate, with its type, per item and resource."""
    hot_keys = sample_hot_values(get_material_rows(assignments), ["boq_item"])
    totals = inherit_status(
        aggregate_material_totals(assignments, proj_id="min_by(proj_id, row_id)"),
        first_status(assignments),
        hot=hot_keys,
    )
    required = apply_norms(totals, rates, hot=hot_keys).selectExpr(
        "task_id",
        "boq_item AS user_field_130",
        "resource_id AS rsrc_id",
        "resource_type AS rsrc_type",
        "proj_id",
        f"status AS {STATUS_COLUMN}",
        *(
            f"{units} AS {quantity}"
            for quantity, units in QUANTITY_TO_UNITS_COLUMN.items()
        ),
    )
    return anti_join(required, assignments, NEW_ROW_ORDER)


def generation_overcount(assignments: DataFrame, norms: DataFrame) -> DataFrame:
    """Compare the row count and budgeted units that full generation would create with those required, per item.

    Both are products of a sum over the item's assignments and a sum over its norms, so no rows need to be generated.
    """
    assignment_totals = aggregate_by(
        _aggregate_by_work_key(prepare_assignments(assignments, zero_fill=True)),
        ["boq_item"],
        assignment_rows="sum(source_rows)",
        activities="count(*)",
        copied_material=sum_or_zero("source_rows * material"),
        material=sum_or_zero("material"),
    )
    norm_totals = aggregate_by(
        _get_rates_with_counts(prepare_norms(norms, zero_fill=True)),
        ["boq_item"],
        norm_rows="sum(norm_rows)",
        resources="count(*)",
        copied_rate=sum_or_zero("norm_rows * norm"),
        rate=sum_or_zero("norm"),
    )
    return join_on(assignment_totals, norm_totals, ["boq_item"]).selectExpr(
        "boq_item",
        "assignment_rows",
        "norm_rows",
        "assignment_rows * norm_rows AS generated_rows",
        "activities * resources AS needed_rows",
        f"{nan_to_null('copied_material * copied_rate')} AS generated_units",
        f"{nan_to_null('material * rate')} AS needed_units",
    )


def generation_diff(assignments: DataFrame, norms: DataFrame) -> DataFrame:
    """Return the activity-resource pairs that `generate_equipment` would add or duplicate, with row counts and budgets.

    The diff is computed from counts, so it costs no more when generation would produce billions of duplicates.
    """
    prepared = prepare_assignments(assignments)
    hot_keys = sample_hot_values(
        prepared.withColumnRenamed(*ITEM_JOIN_KEY), ["boq_item"]
    )
    rates = _get_rates_with_counts(prepare_norms(norms))
    required = join_salted(
        _aggregate_by_work_key(prepared),
        rates,
        ["boq_item"],
        hot=hot_keys,
        spread_by=["task_id"],
    )
    equipment = filter_type(prepared, NONLABOR).withColumnsRenamed(dict(NORM_JOIN_KEYS))
    join_keys = ["task_id", *NORM_KEY]
    derived = join_on(
        required,
        aggregate_by(equipment, join_keys, old_rows="count(*)"),
        join_keys,
        "left",
    ).selectExpr(
        "task_id",
        "resource_id AS rsrc_id",
        "source_rows * norm_rows AS new_rows",
        "(source_rows * norm_rows + coalesce(old_rows, 0)) * (material * norm) AS after",
    )
    existing = prepared.selectExpr(
        *SNAPSHOT_KEY,
        "0L AS new_rows",
        "target_qty AS before",
        f"if({has_type(NONLABOR)}, NULL, target_qty) AS after",
    )
    diff = aggregate_by(
        union_widening(existing, derived),
        SNAPSHOT_KEY,
        rows_before="count_if(new_rows = 0)",
        new_rows="sum(new_rows)",
        units_before=sum_or_zero("before"),
        units_after=sum_or_zero("after"),
    )
    return diff.filter("new_rows > 0").selectExpr(
        *SNAPSHOT_KEY,
        "if(rows_before = 0, 'added', 'multiplied') AS outcome",
        "rows_before",
        "rows_before + new_rows AS rows_after",
        "units_before",
        "units_after",
    )


def collapse_repeated_assignments(assignments: DataFrame) -> DataFrame:
    """Deduplicate labor and equipment rows by activity, item, resource and type, keeping the first row.

    `copies` is the number of input rows per output row. All material rows are kept, as their duplicates are real quantities.
    """
    prepared = prepare_assignments(assignments).select(
        "row_id", *KEY_TEXT_COLUMNS, *QUANTITY_COLUMNS
    )
    is_derived = has_type(*DERIVED_TYPES)
    candidates = with_columns(prepared.filter(is_derived), is_labor=has_type(LABOR))
    deduped = get_latest_by_key(
        candidates,
        ["task_id", "user_field_130", "rsrc_id", "is_labor"],
        ["~row_id"],
        copies="count(*)",
    )
    return with_columns(prepared.filter(f"NOT {is_derived}"), copies="1L").unionByName(
        deduped.drop("is_labor")
    )


def _aggregate_by_work_key(df: DataFrame) -> DataFrame:
    """Count rows of all types and sum the budgeted `material` (null without material rows) per activity and item."""
    is_material = has_type(MATERIAL)
    with_budget = with_columns(
        df.withColumnRenamed(*ITEM_JOIN_KEY),
        budget=f"if({is_material}, coalesce(target_qty, 0D), NULL)",
    )
    return aggregate_by(
        with_budget,
        WORK_KEY,
        source_rows="count(*)",
        material=nan_to_null("sum(budget)"),
    )


def _get_rates_with_counts(norms: DataFrame) -> DataFrame:
    return aggregate_by(
        norms, NORM_KEY, norm_rows="count(*)", norm="max_by(norm, norm_row_id)"
    )
