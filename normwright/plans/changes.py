"""Apply a change feed to assignments.

Each change holds a row's new values. The latest change per `row_id` is applied, with ties broken by the highest
`change_id`, so out-of-order and duplicate delivery do not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normwright.columns import (
    ASSIGNMENT_COLUMNS,
    DERIVED_TYPES,
    NONLABOR,
    QUANTITY_COLUMNS,
)
from normwright.functions.sql import nan_to_null, sum_or_zero
from normwright.functions.text import strip_text
from normwright.operators.checks import require_inputs
from normwright.operators.cleaning import prepare_assignments, prepare_norms
from normwright.operators.derivation import (
    derived_quantities,
    find_hot_keys,
    attach_derivation_inputs,
)
from normwright.operators.frames import with_columns, aggregate_by, union_widening
from normwright.operators.joins import join_on, join_sparse, semi_join
from normwright.operators.updates import get_latest_by_key, update_by_key, update_where
from normwright.sources.scratch import materialize

CHANGE_ORDER = ("changed_at", "change_id")
EDITED_COLUMNS = ("proj_id", *ASSIGNMENT_COLUMNS, "delete_record_flag")
CHANGE_COLUMNS = ("row_id", *CHANGE_ORDER, *EDITED_COLUMNS)

# Budget differences within this tolerance are treated as floating-point error.
_BUDGET_TOLERANCE = 1e-8


def prepare_changes(changes: DataFrame, *, zero_fill: bool = False) -> DataFrame:
    """Clean the changes and set `deleted` where the delete flag is `d`, ignoring case and surrounding whitespace."""
    is_deleted = F.coalesce(
        strip_text("delete_record_flag").isin("d", "D"), F.lit(False)
    )
    return with_columns(
        prepare_assignments(changes.select(*CHANGE_COLUMNS), zero_fill=zero_fill),
        deleted=is_deleted,
    )


def get_latest_changes(
    changes: DataFrame, /, *, zero_fill: bool = False, **aggregates: str
) -> DataFrame:
    """Return the latest change per `row_id` from a batch or streaming DataFrame."""
    return get_latest_by_key(
        prepare_changes(changes, zero_fill=zero_fill),
        ["row_id"],
        CHANGE_ORDER,
        **aggregates,
    )


def update_quantities_by_row(assignments: DataFrame, changes: DataFrame) -> DataFrame:
    """Update quantities on existing rows and record the `change_id`. Deletes and unknown row ids are ignored."""
    target_df = with_columns(prepare_assignments(assignments), change_id="bigint(NULL)")
    updates = prepare_changes(changes).filter("NOT deleted")
    return update_by_key(
        target_df, updates, ["row_id"], CHANGE_ORDER, [*QUANTITY_COLUMNS, "change_id"]
    )


def merge_changes(assignments: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the latest change per row into `assignments`, recording the `change_id` and the `_action` taken.

    The action is `inserted`, `updated`, `deleted` or `kept`; deleted rows are retained for counting. Columns absent
    from the feed keep their value, or are null on inserted rows. The latest changes are materialized first so Spark
    knows their size: a small change set needs no shuffle of the table, and a large one shuffles only candidate rows.
    """
    require_inputs(
        assignments=(assignments, ["row_id", *ASSIGNMENT_COLUMNS]),
        assignment_changes=(changes, CHANGE_COLUMNS),
    )
    columns = [*EDITED_COLUMNS, "change_id"]
    latest_changes = materialize(get_latest_changes(changes))
    target_df = union_widening(
        prepare_assignments(assignments), latest_changes.select(columns).limit(0)
    )
    source_df = latest_changes.selectExpr(
        "row_id", f"struct(deleted, {', '.join(columns)}) AS _edit"
    )
    joined_df = join_sparse(target_df, source_df, "row_id")
    updated_df = update_where(
        joined_df,
        F.expr("_edit IS NOT NULL"),
        {name: F.expr(f"_edit.{name}") for name in columns},
    )
    action_sql = "CASE WHEN _edit IS NULL THEN 'kept' WHEN _edit.deleted THEN 'deleted' ELSE 'updated' END"

    matched_ids = assignments.select("row_id").join(latest_changes, "row_id", "semi")
    inserted_df = (
        latest_changes.filter("NOT deleted")
        .join(matched_ids, "row_id", "anti")
        .select("row_id", *columns)
    )
    return union_widening(
        with_columns(updated_df, _action=action_sql).drop("_edit"),
        with_columns(inserted_df, _action="'inserted'"),
    )


def drop_deleted_rows(merged_df: DataFrame) -> DataFrame:
    """Drop deleted rows and the `_action` column from a merge result."""
    return merged_df.filter("_action != 'deleted'").drop("_action")


def incremental_recalculation(
    assignments: DataFrame, changes: DataFrame, norms: DataFrame
) -> DataFrame:
    """Derive labor and equipment quantities only for the old and new (activity, item) keys of changed rows.

    The table is filtered to the affected keys before aggregating. Missing numeric values are treated as 0.
    """
    work_keys = ["task_id", "user_field_130"]
    target_df = prepare_assignments(assignments, zero_fill=True).select(
        "row_id", *ASSIGNMENT_COLUMNS
    )
    latest_changes = materialize(get_latest_changes(changes, zero_fill=True))
    changed_ids = latest_changes.select("row_id")
    upserts = latest_changes.filter("NOT deleted").select(target_df.columns)

    affected_df = join_on(target_df, changed_ids, ["row_id"], "semi").union(upserts)
    unchanged_df = join_on(
        semi_join(target_df, affected_df, work_keys, find_hot_keys(target_df)),
        changed_ids,
        ["row_id"],
        "anti",
    )
    inputs_df = attach_derivation_inputs(
        materialize(unchanged_df.union(upserts)),
        prepare_norms(norms, zero_fill=True),
        DERIVED_TYPES,
    )
    return inputs_df.withColumns(derived_quantities(0.0)).select(
        "row_id", *work_keys, "rsrc_id", *QUANTITY_COLUMNS
    )


def recalculation_impact(assignments: DataFrame, norms: DataFrame) -> DataFrame:
    """Count, per project and equipment resource, the budgets a recalculation would set to null, populate or change."""
    inputs_df = attach_derivation_inputs(
        prepare_assignments(assignments), prepare_norms(norms), [NONLABOR]
    )
    new_budget_sql = nan_to_null("target_qty_mat * norm")
    return aggregate_by(
        inputs_df.selectExpr(
            "proj_id", "rsrc_id", "target_qty AS old", f"{new_budget_sql} AS new"
        ),
        ["proj_id", "rsrc_id"],
        equipment_rows="count(*)",
        blanked_rows="count_if(old IS NOT NULL AND new IS NULL)",
        filled_rows="count_if(old IS NULL AND new IS NOT NULL)",
        changed_rows=f"count_if(old != new AND abs(new - old) > {_BUDGET_TOLERANCE})",
        old_units=sum_or_zero("old"),
        new_units=sum_or_zero("new"),
    )
