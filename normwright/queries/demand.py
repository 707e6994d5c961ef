"""Derived resource demand by cost, period, activity, bill of quantities (BOQ) heading and trade."""

from pyspark.sql import DataFrame, SparkSession

from normwright.plans import demand, timelines
from normwright.queries.data_folder import tables


def priced_resource_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the labor and equipment units and costs required by each project's material."""
    return demand.priced_resource_demand(
        *tables(spark, data_dir, "assignments", "boq_norms", "resource_catalog")
    )


def top_demand_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten activities by remaining demand for each resource."""
    return demand.top_demand_activities(
        *tables(spark, data_dir, "assignments", "boq_norms")
    )


def productivity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare earned and actual units by project and resource, with subtotals."""
    return demand.productivity_rollup(
        *tables(spark, data_dir, "assignments", "boq_norms")
    )


def earned_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the earned value, actual cost and forecast final cost of labor and equipment per project."""
    return demand.earned_value_forecast(
        *tables(spark, data_dir, "assignments", "boq_norms", "resource_catalog")
    )


def boq_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up labor and equipment units through the BOQ hierarchy."""
    return demand.boq_tree_rollup(
        *tables(spark, data_dir, "boq_items", "assignments", "boq_norms")
    )


def explode_crew_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand per project with crews expanded into individual trades and machines."""
    return demand.explode_crew_demand(
        *tables(spark, data_dir, "assignments", "boq_norms", "crew_members")
    )


def monthly_resource_loading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the monthly and cumulative load of each resource."""
    return timelines.monthly_resource_loading(
        *tables(spark, data_dir, "assignments", "boq_norms")
    )


def resource_overload_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a project's demand exceeds a resource's limit."""
    return timelines.resource_overload_periods(
        *tables(spark, data_dir, "assignments", "boq_norms", "resource_catalog")
    )


def weekly_progress_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the share of each project's remaining units earned according to site reports, by week."""
    return timelines.weekly_progress_curve(
        *tables(spark, data_dir, "material_progress", "assignments", "boq_norms")
    )
