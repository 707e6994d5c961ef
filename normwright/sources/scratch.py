"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from normwright.errors import InputError
from normwright.operators.frames import observe
from normwright.sources.storage import Location

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise InputError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="normwright-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path in the shared folder."""
    return f"{_scope.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a new folder, and delete that folder on exit.

    Results written outside a scope are retained, like Spark's checkpoints, because lazy DataFrames may still read them.
    """
    folder = Location(spark, new_scratch_path(spark, "run"))
    folder.make_folder()
    token = _scope.set(folder.path)
    spark.sparkContext.addJobTag(folder.name)
    try:
        yield
    finally:
        _scope.reset(token)
        # Stages abandoned by adaptive query execution may still be reading from the folder.
        spark.sparkContext.cancelJobsWithTag(folder.name)
        spark.sparkContext.removeJobTag(folder.name)
        folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and gives Spark an accurate size for deciding whether to broadcast.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Materialize `df` and compute the named SQL aggregates in the same pass."""
    observed_df, observation = observe(df, **metric_exprs)
    return materialize(observed_df), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, written="count(*)")
    return materialized_df, metrics["written"]
