"""Reconcile schedule versions: derive row-level changes from two full exports, and merge concurrent edits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from normwright.columns import (
    ASSIGNMENT_COLUMNS,
    KEY_TEXT_COLUMNS,
    QUANTITY_COLUMNS,
    SNAPSHOT_KEY,
    TOLERANCE,
)
from normwright.functions.sql import literal, sum_or_zero
from normwright.operators.checks import require_inputs
from normwright.operators.cleaning import prepare_assignments
from normwright.operators.frames import with_columns, aggregate_by, union_widening
from normwright.operators.ordering import running_sum, scan_groups, with_row_id
from normwright.plans.changes import CHANGE_COLUMNS, get_latest_changes
from normwright.plans.snapshots import union_exports
from normwright.sources.scratch import materialize

MERGE_KEY = ("proj_id", "task_id", "user_field_130", "rsrc_id")
VERSIONS = ("base", "edited", "revised")

_COLUMNS = ("row_id", "proj_id", *ASSIGNMENT_COLUMNS)
_PAIRING_KEY = ("proj_id", *SNAPSHOT_KEY)


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes between two exports, comparing keys, types and quantities.

    Rows are matched one-to-one in sheet order within each project, activity and resource. Identical rows are matched
    first and produce no change; the remaining matches are updates. Each change has an `action`, the row ids from both
    exports, and the new row's values (the old row's for a delete).
    """
    require_inputs(before=(before, _COLUMNS), after=(after, _COLUMNS))
    rows = with_columns(union_exports(before, after, _COLUMNS), kind="lower(rsrc_type)")
    paired_by_content = _pair_rows_by_key(
        rows, [*_PAIRING_KEY, "user_field_130", "kind", *QUANTITY_COLUMNS]
    )
    unmatched = materialize(
        paired_by_content.filter("old IS NULL OR new IS NULL").select("row.*")
    )
    return _pair_rows_by_key(unmatched, _PAIRING_KEY).selectExpr(
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS action",
        "old.row_id AS row_id_before",
        "new.row_id AS row_id_after",
        *(f"row.{name}" for name in _COLUMNS[1:]),
    )


def to_change_feed(
    changes: DataFrame, before: DataFrame, changed_at: str, first_change_id: int = 1
) -> DataFrame:
    """Convert `snapshot_changes` to a feed that `merge_changes` can apply to `before`. Inserts get unused row ids."""
    max_row_id = before.selectExpr("coalesce(max(row_id), 0)").first()[0]
    # Inserts have a null `row_id_before`, so they sort first and get consecutive change ids.
    with_change_ids = with_row_id(
        changes, ["row_id_before", "row_id_after"], "change_id", first=first_change_id
    )
    return with_change_ids.selectExpr(
        "change_id",
        *(
            f"CAST({literal(changed_at)} AS timestamp_ntz) AS {name}"
            for name in ("changed_at", "received_at")
        ),
        f"coalesce(row_id_before, change_id + {max_row_id + 1 - first_change_id}L) AS row_id",
        "proj_id",
        *KEY_TEXT_COLUMNS,
        *(f"string({name}) AS {name}" for name in QUANTITY_COLUMNS),
        "if(action = 'delete', 'd', NULL) AS delete_record_flag",
    )


def three_way_merge(
    base: DataFrame, changes: DataFrame, revised: DataFrame
) -> DataFrame:
    """Merge offline `changes` made to the `base` export with `revised`, a later export of the same schedule.

    Per `MERGE_KEY`, each of the `VERSIONS` is a struct of its three quantity sums, or null if it has no such row. The
    `outcome` is `unchanged` if neither side changed, `edited` or `revised` if only that side did, `agreed` if both
    made the same change, and `conflict` otherwise. `merged` is the resolved version, or null for a conflict.
    """
    require_inputs(
        assignments=(base, _COLUMNS),
        assignment_changes=(changes, CHANGE_COLUMNS),
        assignments_revised=(revised, _COLUMNS[1:]),
    )
    latest_changes = materialize(get_latest_changes(changes))
    flagged_base = base.select(*_COLUMNS).join(
        latest_changes.selectExpr("row_id", "false AS in_edited"), "row_id", "left"
    )
    rows = union_widening(
        with_columns(
            prepare_assignments(flagged_base),
            in_base="true",
            in_edited="in_edited IS NULL",
        ),
        latest_changes.filter("NOT deleted").selectExpr(*_COLUMNS, "true AS in_edited"),
        prepare_assignments(revised.selectExpr(*_COLUMNS[1:], "true AS in_revised")),
    )
    versions = aggregate_by(
        rows, MERGE_KEY, **{name: _quantity_sums_sql(f"in_{name}") for name in VERSIONS}
    )
    outcome_sql = f"""CASE WHEN {_quantities_match_sql("base", "edited")} THEN if({_quantities_match_sql("base", "revised")}, 'unchanged', 'revised')
                       WHEN {_quantities_match_sql("base", "revised")} THEN 'edited'
                       ELSE if({_quantities_match_sql("edited", "revised")}, 'agreed', 'conflict') END"""
    merged_sql = "CASE outcome WHEN 'edited' THEN edited WHEN 'conflict' THEN NULL ELSE revised END"
    return with_columns(with_columns(versions, outcome=outcome_sql), merged=merged_sql)


def _pair_rows_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair each key's n-th rows from the two exports as `old` and `new`; `row` is `new`, falling back to `old`."""
    ranked = scan_groups(rows, [*keys, "later"], ["row_id"], place=running_sum("1"))
    row_sql = f"first(struct(later, {', '.join(_COLUMNS)}))"
    side_exprs = {
        "old": f"{row_sql} FILTER (WHERE NOT later)",
        "new": f"{row_sql} FILTER (WHERE later)",
    }
    return with_columns(
        aggregate_by(ranked, [*keys, "place"], **side_exprs), row="coalesce(new, old)"
    )


def _quantity_sums_sql(condition: str) -> str:
    sums_sql = ", ".join(
        f"{sum_or_zero(name, condition)} AS {name}" for name in QUANTITY_COLUMNS
    )
    return f"if(bool_or({condition}), struct({sums_sql}), NULL)"


def _quantities_match_sql(left: str, right: str) -> str:
    pairs = ((f"{left}.{name}", f"{right}.{name}") for name in QUANTITY_COLUMNS)
    within_tolerance_sql = " AND ".join(
        f"({left_qty} <=> {right_qty} OR abs({left_qty} - {right_qty}) <= {TOLERANCE})"
        for left_qty, right_qty in pairs
    )
    return f"(isnull({left}) = isnull({right}) AND {within_tolerance_sql})"
