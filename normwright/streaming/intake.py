"""Streaming ingestion of the workbooks delivered by sites."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from normwright.columns import QUANTITY_TO_UNITS_COLUMN
from normwright.functions.sql import sum_or_zero
from normwright.operators.cleaning import prepare_assignments, prepare_norms
from normwright.operators.derivation import (
    apply_norms,
    get_latest_norms,
    aggregate_material_totals,
)
from normwright.operators.frames import with_columns, aggregate_by, union_widening
from normwright.operators.joins import anti_join, join_on
from normwright.operators.skew import get_parallelism
from normwright.operators.updates import get_latest_by_key
from normwright.plans.intake import (
    BOQ_FILE,
    EXPORT_FILE,
    LATER_EXPORT_FILE,
    boq_layout,
    export_layout,
    has_file_name,
)
from normwright.sources.files import FILE_SCHEMA, fetch_files, list_files
from normwright.sources.storage import PathLike
from normwright.sources.workbooks import Sheets, decode_workbooks
from normwright.streaming.job import StreamJob

_DELIVERY_KEY = ("folder", "path", "modified_at")
_DELIVERIES_SCHEMA = (
    "folder string, path string, modified_at timestamp_ntz, name string, reason string"
)
_CONTENTS_SCHEMA = """folder string, path string, modified_at timestamp_ntz, is_bill boolean, boq_item string,
    target_qty double, act_qty double, remain_qty double, resource_id string, norm double"""
_DEMAND_SCHEMA = """folder string, resource_id string, export_path string, target_units double, act_units double,
    remain_units double"""


@dataclass
class WorkbookIntake(StreamJob):
    """Maintain each site's demand per resource as its exports and bill of quantities (BOQ) arrive, in any order.

    `files` is a feed of file tables or, with `loose_files`, the root directory of the site folders. In that mode, each
    batch lists the directory and ingests any file with a new modification time. Each workbook is decoded only once,
    on arrival, and its material totals or rates are persisted. Demand for each affected folder is then recomputed
    from its latest valid export and BOQ.
    """

    files: PathLike
    loose_files: bool = False

    def __post_init__(self) -> None:
        self.deliveries = self._append_table(
            "deliveries", _DELIVERIES_SCHEMA, ["folder"]
        )
        self.contents = self._append_table("contents", _CONTENTS_SCHEMA, ["folder"])
        self.demand = self._keyed_table("demand", _DEMAND_SCHEMA, ["folder"])

    def updates(self) -> DataFrame:
        if self.loose_files:
            # Spark's file source processes each path only once, so use a rate source just to trigger the listings.
            return (
                self.spark.readStream.format("rate-micro-batch")
                .options(rowsPerBatch=1, numPartitions=1)
                .load()
            )
        return self._feed(self.files, FILE_SCHEMA).dropDuplicates(
            ["path", "modified_at"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        files = self._new_loose_files(batch_id) if self.loose_files else batch_df
        export, boq = export_layout(), boq_layout()
        decoded = decode_workbooks(
            files, [*export.headers.values(), *boq.headers.values()]
        )
        sheets = Sheets(self._staged(decoded.records), decoded.headers)
        is_export = has_file_name(EXPORT_FILE, LATER_EXPORT_FILE)

        rejection_reason = f"""CASE WHEN {is_export} THEN {export.problem} WHEN {has_file_name(BOQ_FILE)} THEN {boq.problem}
                          ELSE 'neither an export nor a bill' END"""
        new_deliveries = with_columns(sheets.files(), reason=rejection_reason)
        self.deliveries.append(batch_id, new_deliveries)
        totals = aggregate_material_totals(
            prepare_assignments(sheets.rows(export.headers).filter(is_export)),
            _DELIVERY_KEY,
        )
        norms = (
            sheets.rows(boq.headers)
            .filter(has_file_name(BOQ_FILE))
            .withColumnRenamed("sheet_row", "row_id")
        )
        rates = get_latest_norms(prepare_norms(norms, zero_fill=True), _DELIVERY_KEY)
        self.contents.append(
            batch_id,
            union_widening(
                with_columns(totals, is_bill="false"),
                with_columns(rates, is_bill="true"),
            ),
        )

        self.demand.upsert(
            batch_id, self._demand(new_deliveries, batch_id), new_deliveries
        )

    def result(self) -> DataFrame:
        return self.demand.read()

    def ignored(self) -> DataFrame:
        """Return the rejected files with their rejection reasons."""
        return (
            self.deliveries.read()
            .filter("reason IS NOT NULL")
            .select("path", "modified_at", "reason")
        )

    def _new_loose_files(self, batch_id: int) -> DataFrame:
        folder, listing = list_files(self.spark, self.files)
        new_files = anti_join(
            listing, self.deliveries.read(batch_id), ["path", "modified_at"]
        )
        name_filter = has_file_name(EXPORT_FILE, LATER_EXPORT_FILE, BOQ_FILE)
        return fetch_files(
            folder,
            new_files.repartition(get_parallelism(self.spark), "path"),
            name_filter,
        )

    def _demand(self, affected_folders: DataFrame, batch_id: int) -> DataFrame:
        deliveries, contents = (
            table.matching(affected_folders, batch_id + 1)
            for table in (self.deliveries, self.contents)
        )
        valid_deliveries = with_columns(
            deliveries.filter("reason IS NULL"), is_bill=has_file_name(BOQ_FILE)
        )
        latest_deliveries = get_latest_by_key(
            valid_deliveries,
            ["folder", "is_bill"],
            ["modified_at", has_file_name(LATER_EXPORT_FILE)],
        )
        latest_contents = join_on(contents, latest_deliveries, _DELIVERY_KEY, "semi")

        totals = (
            latest_contents.filter("NOT is_bill")
            .drop("resource_id", "norm")
            .withColumnRenamed("path", "export_path")
        )
        rates = latest_contents.filter("is_bill").select(
            "folder", "boq_item", "resource_id", "norm"
        )
        aggregations = {
            column: sum_or_zero(column) for column in QUANTITY_TO_UNITS_COLUMN.values()
        }
        return aggregate_by(
            apply_norms(totals, rates, ["folder"]),
            ["folder", "resource_id", "export_path"],
            **aggregations,
        )
