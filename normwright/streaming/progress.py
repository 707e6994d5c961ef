"""Streaming jobs over site reports of installed material. Spark's state store deduplicates redelivered records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normwright.columns import NORM_KEY, WORK_KEY
from normwright.functions.sql import nan_to_null
from normwright.operators.cleaning import (
    prepare_assignments,
    prepare_norms,
    prepare_reports,
)
from normwright.operators.derivation import aggregate_material_totals
from normwright.operators.frames import with_columns, aggregate_by, union_widening
from normwright.operators.joins import join_on
from normwright.plans.progress import (
    DAY_KEY,
    daily_earned_units,
    join_by_item,
    material_overruns,
    find_rejected_reports,
    value_at_effective_norm,
)
from normwright.sources.scratch import materialize
from normwright.sources.storage import PathLike
from normwright.sources.tables import read_table
from normwright.streaming.job import REPORT_FEED_SCHEMA, REVISION_FEED_SCHEMA, StreamJob

_EARNED_UNITS_SCHEMA = "proj_id string, work_day date, resource_id string, reports bigint, late_reports bigint, earned_units double"
_REJECTED_REPORTS_SCHEMA = """report_id bigint, worked_at timestamp_ntz, proj_id string, task_id string, boq_item string,
    raw_qty string, reason string"""
_USAGE_SCHEMA = "report_id bigint, boq_item string, worked_at timestamp_ntz, qty double"
_NORM_VERSIONS_SCHEMA = "boq_item string, resource_id string, revision_id bigint, effective_at timestamp_ntz, norm double"
_VALUED_REPORTS_SCHEMA = """report_id bigint, resource_id string, boq_item string, worked_at timestamp_ntz, revision_id bigint,
    qty double, norm double, earned_units double"""
_REPORTS_SCHEMA = "task_id string, boq_item string, report_id bigint, worked_at timestamp_ntz, qty double"
_REMAINING_QTY_SCHEMA = "task_id string, boq_item string, remaining_qty double"
_ALERTS_SCHEMA = """task_id string, boq_item string, remaining_qty double, report_id bigint, worked_at timestamp_ntz,
    qty_at_alert double, reported_qty double"""


@dataclass
class DailyEarnedUnits(StreamJob):
    """Maintain earned units per project, day and resource. Late reports count toward the day the work was done.

    Reports that earn no units are written once to `rejected`, with the rejection reason.
    """

    reports: PathLike
    norms: PathLike

    def __post_init__(self) -> None:
        self.earned = self._keyed_table(
            "earned", _EARNED_UNITS_SCHEMA, DAY_KEY, by=["proj_id", "work_day"]
        )
        self.rejected = self._append_table(
            "rejected", _REJECTED_REPORTS_SCHEMA, ["report_id"]
        )

    def updates(self) -> DataFrame:
        deduplicated = self._feed(self.reports, REPORT_FEED_SCHEMA).dropDuplicates(
            ["report_id"]
        )
        return prepare_reports(with_columns(deduplicated, raw_qty="qty"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        reports = self._staged(batch_df)
        rates = self._rates(self.norms).matching(reports, batch_id)
        self.rejected.append(batch_id, find_rejected_reports(reports, rates))

        measures = [name for name in self.earned.columns if name not in DAY_KEY]
        existing_rows = self.earned.matching(
            reports.selectExpr("proj_id", "date(worked_at) AS work_day"), batch_id
        )
        previous_totals = existing_rows.selectExpr(
            *DAY_KEY, f"struct({', '.join(measures)}) AS earlier"
        )
        daily_totals = join_on(
            daily_earned_units(reports, rates), previous_totals, DAY_KEY, "left"
        )
        updated_totals = with_columns(
            daily_totals,
            **{name: f"{name} + coalesce(earlier.{name}, 0)" for name in measures},
        )
        self.earned.upsert(batch_id, updated_totals)

    def result(self) -> DataFrame:
        return with_columns(
            self.earned.read(), earned_units=nan_to_null("earned_units")
        )


@dataclass
class ProgressAtNormInForce(StreamJob):
    """Value each report at the norms effective as of `worked_at`, and restate it when a backdated revision arrives.

    Both feeds are persisted, partitioned by item, so arrival order does not matter. A revision restates only the
    reports between its effective time and that of the next revision.
    """

    reports: PathLike
    revisions: PathLike
    norms: PathLike

    def __post_init__(self) -> None:
        self.history = self._append_table("reports", _USAGE_SCHEMA, ["boq_item"])
        self.versions = self._append_table(
            "revisions", _NORM_VERSIONS_SCHEMA, ["boq_item"]
        )
        self.valued = self._keyed_table(
            "valued",
            _VALUED_REPORTS_SCHEMA,
            ["report_id", "resource_id"],
            by=["report_id"],
        )

    def updates(self) -> DataFrame:
        reports = self._feed(self.reports, REPORT_FEED_SCHEMA)
        revisions = self._feed(self.revisions, REVISION_FEED_SCHEMA)
        records = union_widening(prepare_reports(reports), prepare_norms(revisions))
        return records.dropDuplicates(["report_id", "revision_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_records = self._staged(batch_df)
        reports = new_records.filter("report_id IS NOT NULL").select(
            self.history.columns
        )
        revisions = new_records.filter("revision_id IS NOT NULL").select(
            self.versions.columns
        )
        existing_versions = (
            table.matching(new_records, batch_id)
            for table in (self.versions, self._rates(self.norms))
        )
        versions = materialize(union_widening(revisions, *existing_versions))

        norm_start_times = aggregate_by(
            versions,
            NORM_KEY,
            since="if(bool_or(effective_at IS NULL), NULL, min(effective_at))",
        )
        usages = (
            join_by_item(reports, norm_start_times)
            .filter("since IS NULL OR since <= worked_at")
            .drop("since")
        )
        restated = self._restated(revisions, versions, batch_id).select(usages.columns)
        self.valued.upsert(
            batch_id, value_at_effective_norm(usages.union(restated), versions)
        )
        self.history.append(batch_id, reports)
        self.versions.append(batch_id, revisions)

    def result(self) -> DataFrame:
        return self.valued.read()

    def _restated(
        self, revisions: DataFrame, versions: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the historical (report, resource) pairs that the new `revisions` may affect."""
        revision_ranges = aggregate_by(
            revisions, NORM_KEY, since="min(effective_at)", last="max(effective_at)"
        )
        next_effective_at = "min(effective_at) FILTER (WHERE effective_at > last)"
        periods = aggregate_by(
            join_on(versions, revision_ranges, NORM_KEY),
            [*NORM_KEY, "since"],
            until=next_effective_at,
        )
        (min_effective_at,) = revisions.selectExpr("string(min(effective_at))").first()
        # Use a literal bound so that the predicate is pushed down to the Parquet scan.
        is_recent = F.col("worked_at") >= F.lit(min_effective_at).cast("timestamp_ntz")
        candidates = join_by_item(
            self.history.matching(revisions, batch_id).filter(is_recent), periods
        )
        return candidates.filter(
            "since <= worked_at AND coalesce(worked_at < until, true)"
        )


@dataclass
class MaterialOverruns(StreamJob):
    """Maintain an alert for each activity and item whose reported material exceeds the export's remaining quantity.

    Late reports are ordered by event time, so the running total of each affected key is recomputed from its full
    history. This may create, update or delete its alert.
    """

    reports: PathLike
    assignments: PathLike

    def __post_init__(self) -> None:
        self.history = self._append_table("reports", _REPORTS_SCHEMA, WORK_KEY)
        self.alerts = self._keyed_table("alerts", _ALERTS_SCHEMA, WORK_KEY)

    def updates(self) -> DataFrame:
        reports = self._feed(self.reports, REPORT_FEED_SCHEMA).select(
            self.history.columns
        )
        return prepare_reports(reports.dropDuplicates(["report_id"]), zero_fill=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_reports = self._staged(batch_df)
        reports = new_reports.union(self.history.matching(new_reports, batch_id))
        remaining = self._snapshot(
            "remaining", _REMAINING_QTY_SCHEMA, WORK_KEY, self._remaining
        ).matching(new_reports, batch_id)
        self.alerts.upsert(batch_id, material_overruns(reports, remaining), new_reports)
        self.history.append(batch_id, new_reports)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _remaining(self) -> DataFrame:
        totals = aggregate_material_totals(
            prepare_assignments(read_table(self.spark, self.assignments))
        )
        return totals.selectExpr(*WORK_KEY, "remain_qty AS remaining_qty")
