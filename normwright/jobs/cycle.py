"""Run a period's full update cycle as a single restartable job."""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from normwright.columns import (
    ASSIGNMENT_COLUMNS,
    DERIVED_TYPES,
    NORM_COLUMNS,
    QUANTITY_COLUMNS,
    SNAPSHOT_KEY,
    STATUS_COLUMN,
)
from normwright.functions.sql import sum_or_zero
from normwright.operators.checks import require_inputs
from normwright.operators.cleaning import prepare_assignments
from normwright.operators.derivation import recalculate_quantities
from normwright.operators.diff import only_after, only_before
from normwright.operators.frames import (
    append_rows,
    with_columns,
    fill_zero,
    aggregate_by,
    union_widening,
)
from normwright.operators.joins import split_join_candidates
from normwright.operators.ordering import get_max_row_id, with_next_row_ids
from normwright.plans.changes import CHANGE_COLUMNS, merge_changes, drop_deleted_rows
from normwright.plans.generation import NEW_ROW_ORDER, compute_unassigned_demand
from normwright.plans.norms import (
    REVISION_COLUMNS,
    TYPED_NORM_COLUMNS,
    find_rejected_norm_sources,
    revise_norms,
)
from normwright.sources.storage import Location, PathLike
from normwright.sources.tables import (
    read_table,
    replacing,
    require_disjoint_paths,
    table_exists,
)

log = logging.getLogger(__name__)


class StageCache:
    """Cache of stage output tables. Each is tagged with a hash of the run's inputs and reused while it matches."""

    def __init__(
        self, spark: SparkSession, folder: PathLike, inputs: Sequence[PathLike]
    ):
        self._spark, self._folder = spark, folder
        fingerprints = "\n".join(Location(spark, path).fingerprint() for path in inputs)
        self._marker = f"_INPUTS_{hashlib.sha256(fingerprints.encode()).hexdigest()}"

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = f"{self._folder}/{name}"
        if (
            table_exists(self._spark, path)
            and Location(self._spark, f"{path}/{self._marker}").exists()
        ):
            log.info("keeping the finished stage %s", name)
            return read_table(self._spark, path)
        result_df = build()
        with replacing(self._spark, path) as staging_dir:
            result_df.write.parquet(staging_dir.path)
            (staging_dir / self._marker).touch()
        return self._spark.read.schema(result_df.schema).parquet(path)


def update_cycle(
    spark: SparkSession,
    assignments: PathLike,
    changes: PathLike,
    norms: PathLike,
    revisions: PathLike,
    output: PathLike,
) -> DataFrame:
    """Merge changes, revise norms, add missing resources, recalculate, and diff the result against the original.

    Writes the tables `rejected_norms`, `norms`, `merged`, `missing`, `assignments`, `removed`, `added` and `summary`
    under `output`, and returns `summary`. A restart with the same inputs reuses completed stages.
    """
    input_paths = [assignments, changes, norms, revisions]
    require_disjoint_paths(spark, [output], input_paths)
    original_df, changes_df, boq_df, revisions_df = (
        read_table(spark, path) for path in input_paths
    )
    require_inputs(
        assignments=(
            original_df,
            ["row_id", "proj_id", STATUS_COLUMN, *ASSIGNMENT_COLUMNS],
        ),
        assignment_changes=(changes_df, CHANGE_COLUMNS),
        boq_norms=(boq_df, TYPED_NORM_COLUMNS),
        norm_revisions=(revisions_df, REVISION_COLUMNS),
    )
    stages = StageCache(spark, output, input_paths)

    stages.table(
        "rejected_norms", lambda: find_rejected_norm_sources(boq_df, revisions_df)
    )
    revised_norms_df = stages.table("norms", lambda: revise_norms(boq_df, revisions_df))
    norms_df = fill_zero(
        revised_norms_df.select(*NORM_COLUMNS, "resource_type"), ["norm"]
    )
    merged_df = stages.table(
        "merged",
        lambda: fill_zero(
            drop_deleted_rows(merge_changes(original_df, changes_df)), QUANTITY_COLUMNS
        ),
    )
    missing_df = stages.table(
        "missing", lambda: compute_unassigned_demand(merged_df, norms_df)
    )
    used_ids_df = original_df.select("row_id").union(changes_df.select("row_id"))
    result_df = stages.table(
        "assignments",
        lambda: _recalculate_and_append_missing(
            merged_df, missing_df, norms_df, used_ids_df
        ),
    )

    before_df = prepare_assignments(original_df)
    removed_df = stages.table(
        "removed", lambda: _find_removed_assignments(before_df, result_df, changes_df)
    )
    added_df = stages.table(
        "added", lambda: _find_added_assignments(before_df, result_df, used_ids_df)
    )
    return stages.table(
        "summary", lambda: _summarize_by_resource(result_df, removed_df, added_df)
    )


def _recalculate_and_append_missing(
    merged: DataFrame,
    missing_df: DataFrame,
    norms_df: DataFrame,
    used_ids_df: DataFrame,
) -> DataFrame:
    recalculated_df = recalculate_quantities(
        merged, with_columns(norms_df, norm_row_id="0"), DERIVED_TYPES, if_missing=0.0
    )
    return append_rows(
        recalculated_df, with_next_row_ids(missing_df, used_ids_df, NEW_ROW_ORDER)
    )


def _find_removed_assignments(
    before: DataFrame, result_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Return rows whose (activity, resource) key was removed. Unedited rows keep their key, so they need no check."""
    candidates_df, _ = split_join_candidates(before, changes_df, ["row_id"])
    return only_before(candidates_df, result_df, SNAPSHOT_KEY)


def _find_added_assignments(
    before: DataFrame, result_df: DataFrame, used_ids_df: DataFrame
) -> DataFrame:
    """Return rows with a new (activity, resource) key. Only edited or generated rows can introduce one."""
    candidates_df = result_df.filter(
        f"change_id IS NOT NULL OR row_id > {get_max_row_id(used_ids_df)}"
    )
    return only_after(before, candidates_df, SNAPSHOT_KEY)


def _summarize_by_resource(
    result_df: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Aggregate the result row count, budgeted units, and removed and added row counts per resource."""
    combined_df = union_widening(
        result_df.selectExpr("rsrc_id", "'result' AS source", "target_qty"),
        removed.selectExpr("rsrc_id", "'removed' AS source"),
        added.selectExpr("rsrc_id", "'added' AS source"),
    )
    return aggregate_by(
        combined_df,
        ["rsrc_id"],
        result_rows="count_if(source = 'result')",
        target_units=sum_or_zero("target_qty"),
        removed_rows="count_if(source = 'removed')",
        added_rows="count_if(source = 'added')",
    )
