"""The core workflows over stored tables."""

from pyspark.sql import DataFrame, SparkSession

from normwright.jobs import schedules
from normwright.plans import workflows
from normwright.queries.data_folder import (
    path,
    get_table_paths,
    tables,
    create_working_copy,
)
from normwright.sources.scratch import new_scratch_path


def equipment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the equipment units derived from each activity's material alongside the current units."""
    output_dir = new_scratch_path(spark)
    return schedules.equipment_report(
        spark,
        *get_table_paths(data_dir, "assignments", "boq_norms"),
        f"{output_dir}/report",
    )


def recalculate_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite equipment quantities with derived values in a copy of the assignments table."""
    copy_path = create_working_copy(spark, data_dir, "assignments")
    return schedules.recalculate_equipment(
        spark, copy_path, path(data_dir, "boq_norms"), refusals=f"{copy_path}_refusals"
    )


def refused_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate norm keys that each project must resolve before its equipment can be recalculated."""
    return workflows.find_ambiguous_norms(
        *tables(spark, data_dir, "assignments", "boq_norms")
    )


def generate_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assignments with equipment rows generated from the norms and all equipment quantities derived."""
    output_dir = new_scratch_path(spark)
    return schedules.generate_equipment(
        spark,
        *get_table_paths(data_dir, "assignments", "boq_norms"),
        f"{output_dir}/assignments",
    )


def generate_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assignments with labor and equipment rows generated from valid norms and their quantities derived."""
    input_paths = get_table_paths(data_dir, "assignments", "boq_norms")
    output_dir = new_scratch_path(spark)
    return schedules.generate_resources(
        spark, *input_paths, f"{output_dir}/assignments", f"{output_dir}/rejected_norms"
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the removed, added and common assignments of the two exports, labeled by `outcome`."""
    diff_result = schedules.snapshot_diff(
        spark,
        *get_table_paths(data_dir, "assignments", "assignments_revised"),
        new_scratch_path(spark),
    )
    return diff_result.tables.rows
