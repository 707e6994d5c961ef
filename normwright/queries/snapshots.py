"""Comparisons of the earlier export with the revised one."""

from pyspark.sql import DataFrame, SparkSession

from normwright.plans import snapshots
from normwright.queries.data_folder import tables


def diff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the removed, added and common keys and rows."""
    return snapshots.count_snapshot_diff(
        *tables(spark, data_dir, "assignments", "assignments_revised")
    )


def changed_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantity changes for assignments present in both exports."""
    return snapshots.changed_quantities(
        *tables(spark, data_dir, "assignments", "assignments_revised")
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity status transitions per project."""
    return snapshots.status_transitions(
        *tables(spark, data_dir, "assignments", "assignments_revised")
    )


def resource_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labor or equipment resources that planners replaced with others."""
    return snapshots.resource_substitutions(
        *tables(spark, data_dir, "assignments", "assignments_revised")
    )


def renumbered_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activities that appear as removed and added although only their ID changed."""
    return snapshots.renumbered_activities(
        *tables(spark, data_dir, "assignments", "assignments_revised")
    )


def snapshot_demand_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the change in demand per project and resource, with the contributions of removed and added work."""
    return snapshots.snapshot_demand_change(
        *tables(spark, data_dir, "assignments", "assignments_revised", "boq_norms")
    )
