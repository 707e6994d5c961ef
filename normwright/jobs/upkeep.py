"""Idempotent jobs that keep stored tables up to date."""

import logging
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from normwright.columns import ASSIGNMENT_COLUMNS
from normwright.errors import InputError
from normwright.functions.sql import literal
from normwright.operators.checks import require_columns
from normwright.operators.cleaning import prepare_assignments
from normwright.operators.frames import (
    align_schema,
    append_rows,
    observe,
    union_widening,
)
from normwright.operators.ordering import with_next_row_ids
from normwright.plans.changes import merge_changes, drop_deleted_rows
from normwright.plans.generation import NEW_ROW_ORDER, missing_resources
from normwright.plans.norms import find_rejected_norm_sources, revise_norms
from normwright.sources.scratch import materialize
from normwright.sources.storage import Location, PathLike
from normwright.sources.tables import (
    enable_schema_evolution,
    read_table,
    replace_table,
    require_disjoint_paths,
    table_exists,
)

log = logging.getLogger(__name__)

_SNAPSHOT_PREFIX = "snapshot_name="


class MergeResult(NamedTuple):
    """The merged table and the counts of inserted, updated and deleted rows."""

    table: DataFrame
    counts: dict[str, int]


def merge_assignment_changes(
    spark: SparkSession, assignments: PathLike, changes: PathLike
) -> MergeResult:
    """Merge the inserts, updates and deletes of a change feed into the assignments table, in place."""
    merged = merge_changes(read_table(spark, assignments), read_table(spark, changes))
    metrics = {
        action: f"count_if(_action = '{action}')"
        for action in ("inserted", "updated", "deleted")
    }
    observed, observation = observe(merged, **metrics)
    table = replace_table(drop_deleted_rows(observed), assignments)
    log.info("merged %s into %s: %s", changes, assignments, observation.get)
    return MergeResult(table, observation.get)


def upsert_norm_revisions(
    spark: SparkSession,
    norms: PathLike,
    revisions: PathLike,
    current: PathLike,
    rejected: PathLike,
) -> DataFrame:
    """Upsert revisions into the `current` table, which holds one rate per BOQ item and resource.

    Rows with an invalid resource type accumulate in `rejected`, deduplicated across runs.
    """
    require_disjoint_paths(spark, [current, rejected], [norms, revisions])
    norms_df = read_table(spark, norms)
    revisions_df = read_table(spark, revisions)
    revised = revise_norms(
        norms_df,
        revisions_df,
        read_table(spark, current) if table_exists(spark, current) else None,
    )
    invalid = find_rejected_norm_sources(norms_df, revisions_df)
    if table_exists(spark, rejected):
        invalid = invalid.unionByName(read_table(spark, rejected)).distinct()
    replace_table(invalid, rejected)
    return replace_table(revised, current)


def generate_missing_resources(
    spark: SparkSession, assignments: PathLike, norms: PathLike
) -> DataFrame:
    """Append missing labor and equipment assignments with new row ids, and return the missing assignments.

    If the append is interrupted, the next run adds only the remaining rows.
    """
    existing = read_table(spark, assignments)
    missing = materialize(missing_resources(existing, read_table(spark, norms)))
    new_rows = with_next_row_ids(missing, existing, NEW_ROW_ORDER)
    if Location(spark, assignments).is_folder():
        align_schema(new_rows, existing.schema).write.mode("append").parquet(
            str(assignments)
        )
    else:
        replace_table(append_rows(existing, new_rows), assignments)
    return missing


def stack_snapshot(
    spark: SparkSession, export: PathLike, name: str, history: PathLike
) -> DataFrame:
    """Load an export into the `history` table, overwriting only the partition `snapshot_name=<name>`.

    The schema evolves to include new columns: `read_table` merges the schemas of all snapshots.
    """
    if not name:
        raise InputError("a snapshot needs a name")
    require_disjoint_paths(spark, [history], [export])
    export_df = read_table(spark, export)
    require_columns(export_df, ASSIGNMENT_COLUMNS, name)
    enable_schema_evolution(spark, history)
    return replace_table(prepare_assignments(export_df), _snapshot_path(history, name))


def read_snapshots(
    spark: SparkSession, history: PathLike, names: Sequence[str] | None = None
) -> DataFrame:
    """Read and union the named snapshots (all by default), keeping every column in order of first appearance."""
    if names is None:
        entries = Location(spark, history).names()
        names = [
            unquote(entry.partition("=")[2])
            for entry in entries
            if entry.startswith(_SNAPSHOT_PREFIX)
        ]
    snapshots = {
        name: read_table(spark, _snapshot_path(history, name)) for name in names
    }
    labelled = (
        df.selectExpr(f"{literal(name)} AS snapshot_name", "*")
        for name, df in snapshots.items()
    )
    return union_widening(*labelled)


def _snapshot_path(history: PathLike, name: str) -> str:
    """Return a snapshot's partition path. Only ASCII is escaped, because Spark decodes each escape as one character."""
    escaped = "".join(quote(char, safe="") if char.isascii() else char for char in name)
    return f"{history}/{_SNAPSHOT_PREFIX}{escaped}"
