"""Jobs that reconcile a stored schedule with site reports, newer exports and offline edits."""

import logging
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from normwright.columns import QUANTITY_COLUMNS
from normwright.operators.checks import require_columns
from normwright.operators.joins import anti_join
from normwright.plans.posting import REPORT_COLUMNS, post_reports
from normwright.plans.versions import (
    MERGE_KEY,
    VERSIONS,
    to_change_feed,
    snapshot_changes,
    three_way_merge,
)
from normwright.sources.scratch import materialize, materialize_with_metrics
from normwright.sources.storage import PathLike
from normwright.sources.tables import (
    read_table,
    replace_table,
    replacing,
    require_disjoint_paths,
    table_exists,
)

log = logging.getLogger(__name__)

# Table subdirectory holding the report ids posted by the last run. Spark readers skip underscore-prefixed paths.
_POSTED_REPORTS_PATH = "_receipt/reports"


class ChangeFeed(NamedTuple):
    """The changes between two exports, with counts of inserted, updated, deleted and unchanged rows."""

    changes: DataFrame
    counts: dict[str, int]


def post_site_progress(
    spark: SparkSession,
    assignments: PathLike,
    reports: PathLike,
    norms: PathLike,
    ledger: PathLike,
) -> DataFrame:
    """Post site reports to the assignments table in place, with exactly-once semantics.

    The `ledger` directory holds the `posted` and `rejected` tables; a rejected report is retried if redelivered.
    The posted report ids are committed together with the new table, so a failure cannot leave them out of sync.
    """
    require_disjoint_paths(spark, [ledger], [assignments, reports, norms])
    assignments_df = read_table(spark, assignments)
    reports_df = read_table(spark, reports)
    require_columns(reports_df, REPORT_COLUMNS, "material_progress")
    _book_receipt(spark, assignments, ledger)
    posting = post_reports(
        assignments_df,
        _filter_unposted_reports(reports_df, f"{ledger}/posted"),
        read_table(spark, norms),
    )

    rejected_df = posting.reports.filter("reason IS NOT NULL")
    if table_exists(spark, f"{ledger}/rejected"):
        rejected_df = rejected_df.union(
            anti_join(
                read_table(spark, f"{ledger}/rejected"), reports_df, ["report_id"]
            )
        )
    replace_table(rejected_df, f"{ledger}/rejected")
    with replacing(spark, assignments) as staging_dir:
        posting.assignments.write.parquet(staging_dir.path)
        posting.reports.filter("reason IS NULL").select("report_id").write.parquet(
            f"{staging_dir.path}/{_POSTED_REPORTS_PATH}"
        )
    _book_receipt(spark, assignments, ledger)
    return read_table(spark, assignments)


def snapshot_change_feed(
    spark: SparkSession,
    before: PathLike,
    after: PathLike,
    output: PathLike,
    changed_at: str | None = None,
    first_change_id: int = 1,
) -> ChangeFeed:
    """Write the change feed that transforms snapshot `before` into `after`. `changed_at` defaults to now (UTC)."""
    require_disjoint_paths(spark, [output], [before, after])
    before_df = read_table(spark, before)
    actions = {"inserted": "insert", "updated": "update", "deleted": "delete"}
    metrics = {
        name: f"count_if(action = '{action}')" for name, action in actions.items()
    }
    changes_df, counts = materialize_with_metrics(
        snapshot_changes(before_df, read_table(spark, after)), **metrics
    )
    counts["unchanged"] = before_df.count() - counts["updated"] - counts["deleted"]
    replace_table(
        to_change_feed(
            changes_df,
            before_df,
            changed_at or f"{datetime.now(UTC):%F %T}",
            first_change_id,
        ),
        output,
    )
    log.info("compared %s with %s: %s", before, after, counts)
    return ChangeFeed(changes_df, counts)


def merge_concurrent_edits(
    spark: SparkSession,
    assignments: PathLike,
    changes: PathLike,
    revised: PathLike,
    output: PathLike,
) -> DataFrame:
    """Three-way merge offline edits with a newer export, writing the `merged` and `conflicts` tables under `output`.

    Conflicts are left unresolved and written with the values of all three versions. Returns every key with its outcome.
    """
    input_paths = [assignments, changes, revised]
    require_disjoint_paths(spark, [output], input_paths)
    outcomes_df = materialize(
        three_way_merge(*(read_table(spark, path) for path in input_paths))
    )
    version_exprs = (
        f"{version}.{name} AS {name}_{version}"
        for version in VERSIONS
        for name in QUANTITY_COLUMNS
    )
    merged_df = outcomes_df.filter("merged IS NOT NULL").select(
        *MERGE_KEY, "outcome", "merged.*"
    )
    conflicts_df = outcomes_df.filter("outcome = 'conflict'").selectExpr(
        *MERGE_KEY, *version_exprs
    )
    with replacing(spark, output) as staging_dir:
        merged_df.write.parquet(f"{staging_dir.path}/merged")
        conflicts_df.write.parquet(f"{staging_dir.path}/conflicts")
    return outcomes_df.select(*MERGE_KEY, "outcome", "merged.*")


def _book_receipt(spark: SparkSession, assignments: PathLike, ledger: PathLike) -> None:
    """Append the table's posted report ids to the ledger, so they persist when other jobs overwrite the table."""
    if table_exists(spark, f"{assignments}/{_POSTED_REPORTS_PATH}"):
        new_ids_df = _filter_unposted_reports(
            read_table(spark, f"{assignments}/{_POSTED_REPORTS_PATH}"),
            f"{ledger}/posted",
        )
        new_ids_df.write.mode("append").parquet(f"{ledger}/posted")


def _filter_unposted_reports(reports: DataFrame, posted_path: str) -> DataFrame:
    spark = reports.sparkSession
    if not table_exists(spark, posted_path):
        return reports
    return reports.join(
        spark.read.schema(reports.select("report_id").schema).parquet(posted_path),
        "report_id",
        "anti",
    )
