"""Compare two exports of the same schedules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from normwright.columns import (
    DERIVED_TYPES,
    QUANTITY_COLUMNS,
    SNAPSHOT_KEY,
    STATUS_COLUMN,
    TOLERANCE,
    WORK_KEY,
)
from normwright.functions.sql import nan_to_null, sum_or_zero
from normwright.operators.checks import require_inputs
from normwright.operators.cleaning import (
    clean_columns,
    filter_types,
    prepare_assignments,
    prepare_norms,
)
from normwright.operators.derivation import get_latest_norms, get_material_rows
from normwright.operators.diff import Comparison, compare, diff_counts
from normwright.operators.frames import with_columns, aggregate_by, union_widening
from normwright.operators.joins import join_on


def snapshot_diff(
    before: DataFrame, after: DataFrame, keys: Sequence[str] = SNAPSHOT_KEY
) -> Comparison:
    """Return the removed, added and common assignments.

    Keys are trimmed and compared case-sensitively. Other columns are left unchanged.
    """
    return compare(*_with_clean_keys(before, after, keys), keys)


def count_snapshot_diff(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str] = SNAPSHOT_KEY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the keys and rows of each `snapshot_diff` outcome per `by` group, without building the full diff."""
    return diff_counts(*_with_clean_keys(before, after, keys), keys, by)


def union_exports(
    before: DataFrame,
    after: DataFrame,
    columns: Sequence[str],
    *,
    zero_fill: bool = False,
) -> DataFrame:
    """Union the prepared `columns` of both exports, with `later` set to true on the rows from `after`.

    Grouping this table compares the two sides in a single shuffle of partial aggregates, where a join needs three.
    """
    exports = before.selectExpr(*columns, "false AS later"), after.selectExpr(
        *columns, "true AS later"
    )
    return union_widening(
        *(prepare_assignments(export, zero_fill=zero_fill) for export in exports)
    )


def changed_quantities(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per activity, resource and quantity whose sum differs between exports or is null in only one."""
    sum_exprs = {
        f"{quantity}_{side}": nan_to_null(f"sum({quantity}) FILTER (WHERE {condition})")
        for quantity in QUANTITY_COLUMNS
        for side, condition in (("before", "NOT later"), ("after", "later"))
    }
    rows = union_exports(before, after, [*SNAPSHOT_KEY, *QUANTITY_COLUMNS])
    common = aggregate_by(
        rows, SNAPSHOT_KEY, in_both="min(later) != max(later)", **sum_exprs
    ).filter("in_both")
    measures_sql = ", ".join(
        f"'{quantity}', {quantity}_before, {quantity}_after"
        for quantity in QUANTITY_COLUMNS
    )
    unpivoted = common.selectExpr(
        *SNAPSHOT_KEY,
        f"stack(3, {measures_sql}) AS (measure, value_before, value_after)",
    )
    return unpivoted.filter(
        f"value_before IS DISTINCT FROM value_after AND coalesce(abs(value_after - value_before) > {TOLERANCE}, true)"
    )


def status_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count activity status transitions per project. A `backward` transition usually indicates a bad update."""

    def build_status_sql(side_filter: str) -> str:
        first_status_sql = f"min_by({STATUS_COLUMN}, row_id) FILTER (WHERE {side_filter} AND {STATUS_COLUMN} IS NOT NULL)"
        return f"if(bool_or({side_filter}), coalesce({first_status_sql}, '(none)'), '(absent)')"

    rows = union_exports(before, after, ["row_id", "proj_id", "task_id", STATUS_COLUMN])
    transitions = aggregate_by(
        rows,
        ["proj_id", "task_id"],
        status_before=build_status_sql("NOT later"),
        status_after=build_status_sql("later"),
    )
    status_columns = ["status_before", "status_after"]
    counts = aggregate_by(
        clean_columns(transitions, status_columns),
        ["proj_id", *status_columns],
        activities="count(*)",
    )
    build_rank_sql = (
        "array_position(array('Not Started', 'In Progress', 'Completed'), {})".format
    )
    return with_columns(
        counts,
        backward=f"{build_rank_sql('status_after')} BETWEEN 1 AND {build_rank_sql('status_before')} - 1",
    )


def resource_substitutions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count resource substitutions: exactly one resource removed and one added on the same activity and item."""
    work_key = ["task_id", "user_field_130"]
    rows = filter_types(
        union_exports(before, after, [*work_key, "rsrc_id", "rsrc_type"]), DERIVED_TYPES
    )
    change_flags = aggregate_by(
        rows.dropna(subset="rsrc_id"),
        [*work_key, "rsrc_id"],
        left="NOT max(later)",
        joined="min(later)",
    )
    substitutions = aggregate_by(
        change_flags.filter("left OR joined"),
        work_key,
        is_swap="count_if(left) = 1 AND count_if(joined) = 1",
        old_rsrc_id="max(rsrc_id) FILTER (WHERE left)",
        new_rsrc_id="max(rsrc_id) FILTER (WHERE joined)",
    ).filter("is_swap")
    return aggregate_by(
        substitutions,
        ["old_rsrc_id", "new_rsrc_id"],
        substitutions="count(*)",
        items="count(DISTINCT user_field_130)",
    )


def renumbered_activities(before: DataFrame, after: DataFrame) -> DataFrame:
    """Match a removed activity to an added one in the same project when their rows are equal and the match is unique.

    Rows are compared by resource, item and budget. Each activity is fingerprinted by the exact sum of its row hashes
    (128 bits in total), which is order-independent, counts duplicates and avoids collecting its rows in one partition.
    """
    rows = union_exports(
        before, after, ["proj_id", "task_id", "rsrc_id", "user_field_130", "target_qty"]
    )
    hash_inputs_sql = "isnull(rsrc_id), rsrc_id, isnull(user_field_130), user_field_130, isnull(target_qty), target_qty + 0D"
    fingerprint_exprs = {
        f"content_{seed}": f"sum(CAST(xxhash64({seed}, {hash_inputs_sql}) AS decimal(28, 0)))"
        for seed in (1, 2)
    }
    activities = aggregate_by(
        rows.dropna(subset="task_id"),
        ["proj_id", "task_id"],
        gone="NOT max(later)",
        new="min(later)",
        assignment_rows="count(*)",
        **fingerprint_exprs,
    )
    pairs = aggregate_by(
        activities.filter("gone OR new"),
        ["proj_id", "assignment_rows", *fingerprint_exprs],
        unambiguous="count_if(gone) = 1 AND count_if(new) = 1",
        old_task_id="max(task_id) FILTER (WHERE gone)",
        new_task_id="max(task_id) FILTER (WHERE new)",
    )
    return pairs.filter("unambiguous").select(
        "proj_id", "old_task_id", "new_task_id", "assignment_rows"
    )


def snapshot_demand_change(
    before: DataFrame, after: DataFrame, norms: DataFrame
) -> DataFrame:
    """Compute budgeted demand per project and resource in both exports, with the units from dropped and new work."""
    columns = ["proj_id", "task_id", "user_field_130", "rsrc_type", "target_qty"]
    budgets = aggregate_by(
        get_material_rows(union_exports(before, after, columns, zero_fill=True)),
        ["proj_id", *WORK_KEY],
        before="sum(target_qty) FILTER (WHERE NOT later)",
        after="sum(target_qty) FILTER (WHERE later)",
    )
    change_flags = aggregate_by(
        budgets, WORK_KEY, dropped="count(after) = 0", new="count(before) = 0"
    ).filter("dropped OR new")
    sum_exprs = {
        "units_before": "sum(before)",
        "units_after": "sum(after)",
        "dropped_units": "sum(before) FILTER (WHERE dropped)",
        "new_units": "sum(after) FILTER (WHERE new)",
    }
    per_item = aggregate_by(
        join_on(budgets, change_flags, WORK_KEY, "left"),
        ["proj_id", "boq_item"],
        **sum_exprs,
    )
    demand = join_on(
        per_item, get_latest_norms(prepare_norms(norms, zero_fill=True)), ["boq_item"]
    )
    return aggregate_by(
        demand,
        ["proj_id", "resource_id"],
        **{name: sum_or_zero(f"{name} * norm") for name in sum_exprs},
    )


def _with_clean_keys(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    require_inputs(before=(before, keys), after=(after, keys))
    lowercase_keys = [key.lower() for key in keys]
    return clean_columns(before, lowercase_keys), clean_columns(after, lowercase_keys)
