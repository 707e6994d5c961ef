"""Sketch-based estimates and samples."""

from pyspark.sql import DataFrame, SparkSession

from normwright.plans import estimates
from normwright.queries.data_folder import table, tables


def approx_resource_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct activities, items and projects that use each resource."""
    return estimates.approx_resource_reach(table(spark, data_dir, "assignments"))


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the ratio of actual to norm-derived units per resource."""
    return estimates.approx_usage_quantiles(
        *tables(spark, data_dir, "assignments", "boq_norms")
    )


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap between the two exports per project."""
    return estimates.approx_snapshot_overlap(
        *tables(spark, data_dir, "assignments", "assignments_revised")
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of derivable and underivable equipment rows from each project."""
    return estimates.review_sample(*tables(spark, data_dir, "assignments", "boq_norms"))
