"""Feed schemas and the base class for streaming jobs, which manages output tables, checkpointing and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from normwright.operators.cleaning import prepare_norms
from normwright.operators.derivation import get_latest_norms
from normwright.operators.skew import get_parallelism
from normwright.sources.scratch import new_scratch_path, scratch_scope
from normwright.sources.storage import Location, PathLike
from normwright.sources.tables import read_table
from normwright.streaming.sinks import BEFORE_FIRST_BATCH, AppendTable, KeyedTable

CHANGE_FEED_SCHEMA = """change_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, row_id bigint, proj_id string,
    task_id string, rsrc_id string, rsrc_type string, user_field_130 string, target_qty string, act_qty string,
    remain_qty string, delete_record_flag string"""
REVISION_FEED_SCHEMA = """revision_id bigint, effective_at timestamp_ntz, received_at timestamp_ntz, boq_item string,
    resource_id string, resource_type string, norm string"""
REPORT_FEED_SCHEMA = """report_id bigint, worked_at timestamp_ntz, received_at timestamp_ntz, proj_id string, task_id string,
    boq_item string, qty string"""

_RATES_SCHEMA = "boq_item string, resource_id string, norm double"


@dataclass
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `output`. Restart with the same path to resume.

    Feeds are directories of incoming Parquet files. No watermark is set because late records must always be
    processed, so state grows with the feed and should use the RocksDB state store (see `session.SETTINGS`).

    `partitions` is the partition count of each table (default: one per task). A batch reads only the partitions it
    affects. Set it to several times the number of keys per batch; it is fixed when a table is first written.
    """

    spark: SparkSession
    _: KW_ONLY
    output: PathLike
    files_per_batch: int | None = None
    partitions: int | None = None

    @abstractmethod
    def updates(self) -> DataFrame:
        """Return a streaming DataFrame of new or changed records."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of `updates` to the tables. The batch must be evaluated exactly once."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the result table."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as `5 minutes`; if omitted, process available data and stop."""
        writer = (
            self.updates()
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_in_scope)
        )
        triggered_writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.option(
            "checkpointLocation", f"{self.output}/checkpoint"
        ).start()

    def catch_up(self) -> DataFrame:
        """Process all new data since the last run and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _apply_in_scope(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, batch_id)

    def _feed(self, path: PathLike, schema: str) -> DataFrame:
        source = Location(self.spark, path)
        reader = self.spark.readStream.format("parquet").schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if source.is_folder():
            return reader.option("recursiveFileLookup", True).load(source.path)
        # The file source accepts only directories and globs, so pass a single file as a glob.
        return reader.load(
            f"{source.parent.path}/{{{source.name}}}"
            if source.exists()
            else source.path
        )

    def _staged(self, batch_df: DataFrame) -> DataFrame:
        """Stage the batch as Parquet and reload it in the job's session, as a stateful stream's session disables AQE."""
        path = new_scratch_path(self.spark, "batch")
        batch_df.write.parquet(path)
        return self.spark.read.schema(batch_df.schema).parquet(path)

    def _snapshot(
        self, name: str, schema: str, by: Sequence[str], build: Callable[[], DataFrame]
    ) -> AppendTable:
        """Compute and persist a static input on first use, so that every batch and restart reads the same data."""
        table = self._append_table(name, schema, by)
        if not table.has_starting_rows():
            table.append(BEFORE_FIRST_BATCH, build())
        return table

    def _rates(self, norms_path: PathLike) -> AppendTable:
        """Return a snapshot of the latest rate per item and resource. Unparseable rates are null."""
        return self._snapshot(
            "rates",
            _RATES_SCHEMA,
            ["boq_item"],
            lambda: get_latest_norms(prepare_norms(read_table(self.spark, norms_path))),
        )

    def _append_table(self, name: str, schema: str, by: Sequence[str]) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.output}/{name}",
            schema,
            by,
            self.partitions or get_parallelism(self.spark),
        )

    def _keyed_table(
        self, name: str, schema: str, keys: Sequence[str], by: Sequence[str] = ()
    ) -> KeyedTable:
        num_partitions = self.partitions or get_parallelism(self.spark)
        return KeyedTable(
            self.spark,
            f"{self.output}/{name}",
            schema,
            keys,
            by or keys,
            num_partitions,
        )
