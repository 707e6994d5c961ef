"""Batch jobs for stored assignment and norm tables.

Each job validates its inputs before writing, is safe to rerun, and returns the data it wrote.
"""

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from normwright.operators.checks import require_no_rows
from normwright.operators.diff import OUTCOMES, Comparison
from normwright.operators.frames import observe
from normwright.plans import quality, snapshots, workflows
from normwright.sources.storage import PathLike
from normwright.sources.tables import (
    read_table,
    replace_table,
    replacing,
    require_disjoint_paths,
)

log = logging.getLogger(__name__)


class StoredDiff(NamedTuple):
    """The `removed`, `added` and `common` tables of a snapshot diff, with their row counts."""

    tables: Comparison
    counts: dict[str, int]


def clean_assignments(
    spark: SparkSession, assignments: PathLike, output: PathLike
) -> DataFrame:
    """Stage a raw export as a typed table with logical column names."""
    require_disjoint_paths(spark, [output], [assignments])
    return replace_table(
        quality.clean_assignments(read_table(spark, assignments)), output
    )


def equipment_report(
    spark: SparkSession, assignments: PathLike, norms: PathLike, output: PathLike
) -> DataFrame:
    """Write a report comparing current equipment units with those derived from material quantities."""
    require_disjoint_paths(spark, [output], [assignments, norms])
    return replace_table(
        workflows.equipment_report(
            read_table(spark, assignments), read_table(spark, norms)
        ),
        output,
    )


def recalculate_equipment(
    spark: SparkSession,
    assignments: PathLike,
    norms: PathLike,
    refusals: PathLike,
    output: PathLike | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite a table's equipment quantities with derived values, in place unless `output` is given.

    Rejected projects and the duplicate norm keys they reference are written to `refusals`. With `strict`, any such
    project fails the job instead.
    """
    require_disjoint_paths(
        spark, [refusals, *([output] if output else [])], [assignments, norms]
    )
    assignments_df = read_table(spark, assignments)
    norms_df = read_table(spark, norms)
    ambiguous_df = workflows.find_ambiguous_norms(assignments_df, norms_df)
    if strict:
        require_no_rows(ambiguous_df, "equipment must match at most one norm row")
    recalculated_df = workflows.recalculate_equipment(
        assignments_df, norms_df, ambiguous=replace_table(ambiguous_df, refusals)
    )
    return replace_table(recalculated_df, output or assignments)


def generate_equipment(
    spark: SparkSession, assignments: PathLike, norms: PathLike, output: PathLike
) -> DataFrame:
    """Generate equipment rows from the norms and write them with the assignments to a new table."""
    require_disjoint_paths(spark, [output], [assignments, norms])
    return replace_table(
        workflows.generate_equipment(
            read_table(spark, assignments), read_table(spark, norms)
        ),
        output,
    )


def generate_resources(
    spark: SparkSession,
    assignments: PathLike,
    norms: PathLike,
    output: PathLike,
    rejected: PathLike,
    strict: bool = False,
) -> DataFrame:
    """Generate labor and equipment rows from the norms and write them with the assignments to a new table.

    Norm rows with an invalid type are written to `rejected`. With `strict`, any such row fails the job instead.
    """
    require_disjoint_paths(spark, [output, rejected], [assignments, norms])
    norms_df = read_table(spark, norms)
    generated_df = workflows.generate_resources(
        read_table(spark, assignments), norms_df, strict=strict
    )
    replace_table(workflows.find_rejected_norms(norms_df), rejected)
    return replace_table(generated_df, output)


def snapshot_diff(
    spark: SparkSession, before: PathLike, after: PathLike, output: PathLike
) -> StoredDiff:
    """Diff two exports and overwrite the `output` directory with the `removed`, `added` and `common` tables.

    All rows are written in a single pass, partitioned by outcome. The `common` partition, which holds most rows, is
    then already in its final form; only the other two are rewritten, each with its own side's columns.
    """
    require_disjoint_paths(spark, [output], [before, after])
    comparison = snapshots.snapshot_diff(
        read_table(spark, before), read_table(spark, after)
    )
    observed_df, observation = observe(
        comparison.rows, **{name: f"count_if(outcome = '{name}')" for name in OUTCOMES}
    )
    with replacing(spark, output) as staging_dir:
        partitioned_dir = staging_dir / "by_outcome"
        observed_df.write.partitionBy("outcome").parquet(partitioned_dir.path)
        staged_diff = replace(
            comparison,
            rows=spark.read.schema(observed_df.schema).parquet(partitioned_dir.path),
        )
        staged_diff.removed.write.parquet(f"{staging_dir.path}/removed")
        staged_diff.added.write.parquet(f"{staging_dir.path}/added")
        if (common_partition := partitioned_dir / "outcome=common").exists():
            common_partition.rename(staging_dir / "common")
        else:
            staged_diff.common.write.parquet(f"{staging_dir.path}/common")
        partitioned_dir.discard()
    log.info("compared %s with %s: %s", before, after, observation.get)
    output_dfs = (
        spark.read.schema(getattr(staged_diff, name).schema).parquet(f"{output}/{name}")
        for name in OUTCOMES
    )
    return StoredDiff(comparison.reassembled(*output_dfs), observation.get)
