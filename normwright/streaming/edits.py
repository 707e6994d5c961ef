"""Streaming jobs over the assignment change feed. Spark's state store holds the latest change for each row."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from normwright.columns import MATERIAL, ITEM_JOIN_KEY, WORK_KEY
from normwright.operators.cleaning import filter_type, prepare_assignments
from normwright.operators.derivation import compute_resource_demand
from normwright.operators.frames import fill_zero
from normwright.operators.joins import join_on
from normwright.plans.changes import get_latest_changes
from normwright.plans.workflows import require_workflow_columns
from normwright.sources.scratch import materialize
from normwright.sources.storage import PathLike
from normwright.sources.tables import read_table
from normwright.streaming.job import CHANGE_FEED_SCHEMA, StreamJob
from normwright.streaming.sinks import BEFORE_FIRST_BATCH

_STATE_SCHEMA = """row_id bigint, change_id bigint, changed_at timestamp_ntz, deleted boolean, changes bigint, proj_id string,
    task_id string, rsrc_id string, rsrc_type string, user_field_130 string, target_qty double, act_qty double,
    remain_qty double"""
_MATERIAL_SCHEMA = """row_id bigint, task_id string, user_field_130 string, rsrc_type string, target_qty double,
    act_qty double, remain_qty double"""
_ROW_WORK_KEY_SCHEMA = "row_id bigint, task_id string, user_field_130 string"
_WORK_KEY = ("task_id", "user_field_130")
_UNITS_SCHEMA = """task_id string, boq_item string, resource_id string, target_units double, act_units double,
    remain_units double"""


@dataclass
class AssignmentState(StreamJob):
    """Maintain the latest state and change count of every changed assignment, including deleted ones."""

    changes: PathLike

    def __post_init__(self) -> None:
        self.state = self._keyed_table("state", _STATE_SCHEMA, ["row_id"])

    def updates(self) -> DataFrame:
        return get_latest_changes(
            self._feed(self.changes, CHANGE_FEED_SCHEMA).dropDuplicates(["change_id"]),
            changes="count(*)",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.state.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.state.read()


@dataclass
class DerivedUnits(StreamJob):
    """Incrementally update the derived units per activity, item and resource as material rows change.

    A change affects its row's old and new work keys. Only those keys are re-aggregated, from their current rows, so
    sums never drift and keys with no material rows are deleted. Material rows are partitioned by work key, and
    `places` is the index from row ID to work key.
    """

    changes: PathLike
    assignments: PathLike
    norms: PathLike

    def __post_init__(self) -> None:
        self.places = self._keyed_table("places", _ROW_WORK_KEY_SCHEMA, ["row_id"])
        self.material = self._keyed_table(
            "material", _MATERIAL_SCHEMA, [*_WORK_KEY, "row_id"], by=_WORK_KEY
        )
        self.units = self._keyed_table("units", _UNITS_SCHEMA, WORK_KEY)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        if not self.units.has_starting_rows():
            export = read_table(self.spark, self.assignments)
            require_workflow_columns(
                export, read_table(self.spark, self.norms), ["row_id"], ["row_id"]
            )
            self.material.upsert(
                BEFORE_FIRST_BATCH, filter_type(prepare_assignments(export), MATERIAL)
            )
            self.places.upsert(BEFORE_FIRST_BATCH, self.material.read())
            self.units.upsert(
                BEFORE_FIRST_BATCH,
                self._derive(self.material.read(), self._rates(self.norms).read()),
            )
        return super().start(trigger_interval)

    def updates(self) -> DataFrame:
        return get_latest_changes(self._feed(self.changes, CHANGE_FEED_SCHEMA))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_changes = self._staged(batch_df)
        new_rows = filter_type(latest_changes.filter("NOT deleted"), MATERIAL).select(
            self.material.columns
        )
        old_keys = materialize(self.places.matching(latest_changes, batch_id))
        affected_keys = old_keys.select(*_WORK_KEY).union(new_rows.select(*_WORK_KEY))
        affected_unit_keys = affected_keys.withColumnRenamed(*ITEM_JOIN_KEY)

        unchanged_rows = join_on(
            self.material.matching(affected_keys, batch_id),
            latest_changes.select("row_id"),
            ["row_id"],
            "anti",
        )
        rates = self._rates(self.norms).matching(affected_unit_keys, batch_id)
        self.units.upsert(
            batch_id,
            self._derive(unchanged_rows.union(new_rows), rates),
            affected_unit_keys,
        )
        self.material.upsert(batch_id, new_rows, old_keys)
        self.places.upsert(batch_id, new_rows, old_keys)

    def result(self) -> DataFrame:
        return self.units.read()

    @staticmethod
    def _derive(material: DataFrame, rates: DataFrame) -> DataFrame:
        return compute_resource_demand(
            material, fill_zero(rates, ["norm"]), by=["task_id"]
        )
