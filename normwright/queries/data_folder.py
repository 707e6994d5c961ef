"""Helpers for locating, reading and copying the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from normwright.sources.files import copy_files
from normwright.sources.scratch import new_scratch_path


def path(data_dir: str, name: str) -> str:
    """Return the path of the table `name`."""
    return f"{data_dir}/{name}.parquet"


def get_table_paths(data_dir: str, *names: str) -> list[str]:
    """Return the path of each table in `names`."""
    return [path(data_dir, name) for name in names]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name`."""
    return spark.read.parquet(path(data_dir, name))


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each table in `names`."""
    return [table(spark, data_dir, name) for name in names]


def create_working_copy(spark: SparkSession, data_dir: str, name: str) -> str:
    """Copy a table to the shared scratch directory, where a job can modify it, and return the path of the copy."""
    copy_path = f"{new_scratch_path(spark, 'copy')}/{name}"
    copy_files(spark, path(data_dir, name), copy_path)
    return copy_path
