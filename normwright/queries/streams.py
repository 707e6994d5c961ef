"""Streaming jobs, run from a new checkpoint until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from normwright import streaming
from normwright.queries.data_folder import path, get_table_paths
from normwright.sources.scratch import new_scratch_path


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each site's demand per resource from its latest export and its BOQ."""
    return streaming.WorkbookIntake(
        spark, path(data_dir, "workbook_files"), output=new_scratch_path(spark)
    ).catch_up()


def stream_assignment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every assignment in the change feed."""
    return streaming.AssignmentState(
        spark, path(data_dir, "assignment_changes"), output=new_scratch_path(spark)
    ).catch_up()


def stream_derived_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return derived units per activity, item and resource after applying all changes."""
    input_paths = get_table_paths(
        data_dir, "assignment_changes", "assignments", "boq_norms"
    )
    return streaming.DerivedUnits(
        spark, *input_paths, output=new_scratch_path(spark)
    ).catch_up()


def stream_daily_earned_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate earned units by project, day and resource."""
    input_paths = get_table_paths(data_dir, "material_progress", "boq_norms")
    return streaming.DailyEarnedUnits(
        spark, *input_paths, output=new_scratch_path(spark)
    ).catch_up()


def stream_progress_at_norm_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each site report's earned units using the norms in effect when the work was done."""
    input_paths = get_table_paths(
        data_dir, "material_progress", "norm_revisions", "boq_norms"
    )
    return streaming.ProgressAtNormInForce(
        spark, *input_paths, output=new_scratch_path(spark)
    ).catch_up()


def stream_material_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activities and items whose reported material exceeds the remaining quantity at export time."""
    input_paths = get_table_paths(data_dir, "material_progress", "assignments")
    return streaming.MaterialOverruns(
        spark, *input_paths, output=new_scratch_path(spark)
    ).catch_up()
