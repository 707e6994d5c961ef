"""Replace stored tables without risk of data loss, even with a result computed from the same table.

Spark's overwrite mode deletes the old files before it writes. Here the new version is staged in a hidden sibling
folder, the old one is renamed to `.<name>.<run>.old`, and the new one is renamed into place. Old versions are
retained: the library only deletes what it created in the same run. A single writer per table is assumed.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from normwright.errors import InputError
from normwright.sources.storage import Location, PathLike

# Matches a run's hidden staging and backup folders. The regex behaves the same in Java and Python.
RUN_FOLDER_PATTERN = (
    r"\.(?:[^/]*\.)?[0-9]{8}T[0-9]{12}-[0-9a-f]{8}\.(?:new|old|partial)"
)

_SCHEMA_EVOLUTION_MARKER = "_GAINS_COLUMNS"


def generate_run_id() -> str:
    """Return a unique run ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def read_table(
    spark: SparkSession, path: PathLike, format: str = "parquet"
) -> DataFrame:
    """Read a table after recovering from any interrupted replacement."""
    if not table_exists(spark, path):
        raise InputError(f"there is no table at {path}")
    merge_schema = (Location(spark, path) / _SCHEMA_EVOLUTION_MARKER).exists()
    return (
        spark.read.format(format)
        .options(header=True, mergeSchema=merge_schema)
        .load(str(path))
    )


def enable_schema_evolution(spark: SparkSession, path: PathLike) -> None:
    """Mark a table whose partitions may have different schemas. Reads then have to merge the schema of every file."""
    (Location(spark, path) / _SCHEMA_EVOLUTION_MARKER).touch()


def table_exists(spark: SparkSession, path: PathLike) -> bool:
    """Return whether a table exists at `path`, after recovering from any interrupted replacement."""
    return recover_table(Location(spark, path))


def replace_table(df: DataFrame, path: PathLike, format: str = "parquet") -> DataFrame:
    """Replace the table at `path` with `df` and return the stored table. `df` may itself read from `path`."""
    with replacing(df.sparkSession, path) as staging:
        df.write.format(format).option("header", True).save(staging.path)
    return (
        df.sparkSession.read.format(format)
        .option("header", True)
        .schema(df.schema)
        .load(str(path))
    )


@contextmanager
def replacing(
    spark: SparkSession, path: PathLike, recovering: bool = True
) -> Iterator[Location]:
    """Yield a staging location that replaces `path` if the block succeeds.

    With `recovering`, first check the parent folder for an interrupted replacement and complete it.
    """
    target = Location(spark, path)
    if recovering:
        recover_table(target)
    version = f".{target.name}.{generate_run_id()}"
    staging = target.parent / f"{version}.new"
    backup = target.parent / f"{version}.old"
    try:
        yield staging
    except BaseException:
        staging.discard()
        raise
    if target.exists():
        target.rename(backup)
    try:
        staging.rename(target)
    except Exception:
        if backup.exists():
            backup.rename(target)
        raise


def recover_table(target: Location) -> bool:
    """Complete a replacement interrupted between its two renames, and return whether the table exists.

    The old version is moved only after the new one is fully written, so a `.new` folder with a matching `.old`
    folder is guaranteed to be complete.
    """
    if target.exists():
        return True
    siblings = set(target.parent.names())
    hidden_name = f".{target.name}"
    for name in sorted(siblings, reverse=True):
        version, _, suffix = name.rpartition(".")
        if (
            suffix == "new"
            and version.rpartition(".")[0] == hidden_name
            and f"{version}.old" in siblings
        ):
            (target.parent / name).rename(target)
            return True
    return False


def require_disjoint_paths(
    spark: SparkSession, outputs: Sequence[PathLike], inputs: Sequence[PathLike]
) -> None:
    """Raise `InputError` if an output path overlaps an input or another output."""
    used_locations = [Location(spark, path) for path in inputs]
    for path in outputs:
        target = Location(spark, path)
        for other in used_locations:
            if target.overlaps(other):
                raise InputError(f"the output {target.path} overlaps {other.path}")
        used_locations.append(target)
