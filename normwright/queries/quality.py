"""Data quality checks on assignments: internal consistency and agreement with the norms, BOQ and resource catalog."""

from pyspark.sql import DataFrame, SparkSession

from normwright.plans import quality
from normwright.queries.data_folder import table, tables


def activity_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity's status and the number of its rows with a conflicting status."""
    return quality.activity_status(table(spark, data_dir, "assignments"))


def underivable_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labor and equipment rows whose units cannot be derived, with the reasons."""
    return quality.underivable_assignments(
        *tables(spark, data_dir, "assignments", "boq_norms")
    )


def unparsed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quantity and norm strings that cannot be parsed as numbers."""
    return quality.unparsed_numbers(
        *tables(spark, data_dir, "assignments", "boq_norms")
    )


def resource_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assignments whose resource type differs from that of their norm."""
    return quality.resource_type_conflicts(
        *tables(spark, data_dir, "assignments", "boq_norms")
    )


def progress_inconsistencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find material quantities that are inconsistent with their activity's status."""
    return quality.progress_inconsistencies(table(spark, data_dir, "assignments"))


def mixed_material_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find material totals that mix different units of measure."""
    return quality.mixed_material_units(
        *tables(spark, data_dir, "assignments", "resource_catalog")
    )


def near_miss_norm_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely norm matches for mistyped resources or malformed item numbers."""
    return quality.near_miss_norm_keys(
        *tables(spark, data_dir, "assignments", "boq_norms")
    )


def suggest_missing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest BOQ items for labor and equipment rows that are missing one."""
    return quality.suggest_missing_items(
        *tables(spark, data_dir, "assignments", "boq_norms")
    )


def repair_assignment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest join key corrections that would match underivable rows to a norm, with the resulting budgets."""
    return quality.repair_assignment_keys(
        *tables(spark, data_dir, "assignments", "boq_norms")
    )


def boq_quantity_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile scheduled material with the BOQ quantity per item."""
    return quality.boq_quantity_reconciliation(
        *tables(spark, data_dir, "assignments", "boq_items")
    )
