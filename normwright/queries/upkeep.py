"""Table maintenance queries: staging, change feeds, norm revisions and assignment generation."""

from pyspark.sql import DataFrame, SparkSession

from normwright.columns import ASSIGNMENT_COLUMNS, QUANTITY_COLUMNS
from normwright.jobs import cycle, reconcile, schedules, upkeep
from normwright.plans import changes, generation
from normwright.queries.data_folder import (
    path,
    get_table_paths,
    table,
    tables,
    create_working_copy,
)
from normwright.sources.scratch import new_scratch_path


def clean_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw export as a typed table with logical column names."""
    return schedules.clean_assignments(
        spark, path(data_dir, "assignments"), f"{new_scratch_path(spark)}/staged"
    )


def update_quantities_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assignment's quantities after applying its latest change."""
    updated = changes.update_quantities_by_row(
        *tables(spark, data_dir, "assignments", "assignment_changes")
    )
    return updated.select(
        "row_id", "task_id", "rsrc_id", *QUANTITY_COLUMNS, "change_id"
    )


def merge_assignment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into a copy of the assignments table."""
    copy_path = create_working_copy(spark, data_dir, "assignments")
    return upkeep.merge_assignment_changes(
        spark, copy_path, path(data_dir, "assignment_changes")
    ).table


def upsert_norm_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revisions and return the current norms table, with one validated rate per item and resource."""
    input_paths = get_table_paths(data_dir, "boq_norms", "norm_revisions")
    output_dir = new_scratch_path(spark)
    return upkeep.upsert_norm_revisions(
        spark, *input_paths, f"{output_dir}/current", f"{output_dir}/rejected"
    )


def stack_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both exports into one history table as the snapshots `before` and `after`."""
    history_path = new_scratch_path(spark)
    upkeep.stack_snapshot(spark, path(data_dir, "assignments"), "before", history_path)
    upkeep.stack_snapshot(
        spark, path(data_dir, "assignments_revised"), "after", history_path
    )
    return upkeep.read_snapshots(spark, history_path, ["before", "after"])


def generate_missing_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append missing labor and equipment assignments to a copy of the table and return the new rows."""
    copy_path = create_working_copy(spark, data_dir, "assignments")
    return upkeep.generate_missing_resources(
        spark, copy_path, path(data_dir, "boq_norms")
    )


def generation_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate how much duplicates from full generation would inflate row counts and units per item."""
    return generation.generation_overcount(
        *tables(spark, data_dir, "assignments", "boq_norms")
    )


def generation_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (activity, resource) pairs that equipment generation would add or duplicate."""
    return generation.generation_diff(
        *tables(spark, data_dir, "assignments", "boq_norms")
    )


def collapse_repeated_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate assignments created by repeated generation or import."""
    return generation.collapse_repeated_assignments(
        table(spark, data_dir, "assignments")
    )


def recalculation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the budgets that recalculation would change or set to null, per project and equipment resource."""
    return changes.recalculation_impact(
        *tables(spark, data_dir, "assignments", "boq_norms")
    )


def incremental_recalculation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalculate labor and equipment quantities only for work affected by the change feed."""
    return changes.incremental_recalculation(
        *tables(spark, data_dir, "assignments", "assignment_changes", "boq_norms")
    )


def post_site_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post all site reports to a copy of the assignments table and return the result."""
    copy_path = create_working_copy(spark, data_dir, "assignments")
    input_paths = get_table_paths(data_dir, "material_progress", "boq_norms")
    posted = reconcile.post_site_progress(
        spark, copy_path, *input_paths, new_scratch_path(spark, "ledger")
    )
    return posted.select("row_id", "proj_id", *ASSIGNMENT_COLUMNS, "posted_qty")


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row inserts, updates and deletes that transform the earlier export into the revised one."""
    input_paths = get_table_paths(data_dir, "assignments", "assignments_revised")
    return reconcile.snapshot_change_feed(
        spark, *input_paths, f"{new_scratch_path(spark)}/feed"
    ).changes


def merge_concurrent_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed with the revised export and return the outcome per project, activity, item and resource."""
    input_paths = get_table_paths(
        data_dir, "assignments", "assignment_changes", "assignments_revised"
    )
    return reconcile.merge_concurrent_edits(
        spark, *input_paths, f"{new_scratch_path(spark)}/merge"
    )


def update_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full update cycle for one period and return the outcome per resource."""
    input_paths = get_table_paths(
        data_dir, "assignments", "assignment_changes", "boq_norms", "norm_revisions"
    )
    return cycle.update_cycle(spark, *input_paths, new_scratch_path(spark))
