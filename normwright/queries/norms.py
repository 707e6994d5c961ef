"""Norm audit and history queries."""

from pyspark.sql import DataFrame, SparkSession

from normwright.plans import norms, workflows
from normwright.queries.data_folder import table, tables


def duplicate_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate norm keys, their effective rate and the equipment rows they block from recalculation."""
    return norms.duplicate_norms(*tables(spark, data_dir, "boq_norms", "assignments"))


def norm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each norm's rate history with validity periods."""
    return norms.norm_history(*tables(spark, data_dir, "boq_norms", "norm_revisions"))


def norm_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the impact of norm revisions on remaining units."""
    return norms.norm_revision_impact(
        *tables(spark, data_dir, "assignments", "boq_norms", "norm_revisions")
    )


def norm_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each item's material has norms, and which norms are unused."""
    return norms.norm_coverage(*tables(spark, data_dir, "assignments", "boq_norms"))


def norm_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers among the norms for the same resource on comparable items."""
    return norms.norm_outliers(*tables(spark, data_dir, "boq_norms", "boq_items"))


def invalid_norm_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return norm rows whose resource type is invalid for assignment generation."""
    rejected = workflows.find_rejected_norms(table(spark, data_dir, "boq_norms"))
    return rejected.select("row_id", "boq_item", "resource_id", "resource_type")
