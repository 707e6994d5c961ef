"""Norm fitting, prediction, recommendation and clustering queries."""

from pyspark.sql import DataFrame, SparkSession

from normwright.models import balance, items, rates
from normwright.queries.data_folder import table, tables


def fit_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit norms to actual units and return them alongside the BOQ norms."""
    return rates.fit_norms(*tables(spark, data_dir, "assignments", "boq_norms"))


def predict_missing_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rate for every norm row, including rows with a blank or invalid rate."""
    return rates.predict_missing_norms(
        *tables(spark, data_dir, "boq_norms", "boq_items")
    )


def predict_final_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict units at completion for labor and equipment assignments."""
    return rates.predict_final_units(
        *tables(spark, data_dir, "assignments", "boq_norms")
    )


def recommend_item_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five resources for each item without norms and each held-out item."""
    return items.recommend_item_resources(
        *tables(spark, data_dir, "boq_items", "boq_norms")
    )


def cluster_items_by_resource_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the items of all BOQs into at most twenty clusters by resource mix."""
    return items.cluster_items_by_resource_mix(table(spark, data_dir, "boq_norms"))


def balance_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one productivity factor per project and one per resource to actual units."""
    return balance.balance_productivity(
        *tables(spark, data_dir, "assignments", "boq_norms")
    )
