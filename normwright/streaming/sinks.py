"""Exactly-once Parquet sinks for `foreachBatch`, where the cost of a batch scales with the partitions it affects.

Tables are hash-partitioned by their lookup columns. Each batch commits one directory, named after its batch ID, with
a single rename. The directory adds a *layer* to each affected partition and holds a manifest of every partition's
current layers. A batch replayed after a restart starts from the previous batch's manifest and overwrites its own
directory, so no rows are lost or duplicated.

When a partition reaches `COMPACT_AFTER` layers with the same batch count, they are compacted into one. Both the number
of layers and the number of times a row is rewritten are therefore logarithmic in the partition's batch count.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from normwright.operators.frames import (
    align_schema,
    with_columns,
    aggregate_by,
    union_widening,
)
from normwright.operators.joins import join_on, semi_join
from normwright.sources.storage import Location
from normwright.sources.tables import replacing

# Batch ID reserved for a table's initial rows.
BEFORE_FIRST_BATCH = -1

COMPACT_AFTER = 8

# Maps each partition to its layers, oldest first, as (ID of the batch that wrote it, number of batches it contains).
PartitionLayers = dict[int, list[tuple[int, int]]]


class AppendTable:
    """An append-only table written in micro-batches. The first batch fixes the number of `partitions`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        by: Sequence[str],
        partitions: int,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._by = list(by)
        self._partitions = partitions
        self._stored = StructType.fromDDL(schema)
        self.columns = [name for name in self._stored.names if not name.startswith("_")]

    def has_starting_rows(self) -> bool:
        return Location(self._spark, self._folder(BEFORE_FIRST_BATCH)).exists()

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch to the table, evaluating `rows` only once."""
        layers = self._layers(batch_id)
        with replacing(
            self._spark, self._folder(batch_id), recovering=False
        ) as staging:
            self._write(align_schema(rows, self._stored), staging / "new", len(layers))
            affected = [
                int(name.partition("=")[2])
                for name in (staging / "new").each_name()
                if "=" in name
            ]
            to_compact = {
                partition: _add_layer(layers[partition], batch_id)
                for partition in affected
            }
            if new_paths := [
                f"{staging.path}/new/partition={partition}"
                for partition in affected
                if to_compact[partition]
            ]:
                combined_df = self._load([*self._paths(to_compact), *new_paths])
                self._write(
                    self._resolved(combined_df, combined_df),
                    staging / "merged",
                    len(layers),
                )
            (staging / "layers.json").write_text(json.dumps(list(layers.values())))

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding batch `before`."""
        return self._read(self._layers(before))

    def matching(self, wanted: DataFrame, before: int) -> DataFrame:
        """Return rows that match `wanted` on the lookup columns, reading only the relevant partitions."""
        layers = self._layers(before)
        if not any(layers.values()):
            return self._read({})
        keys_df = align_schema(
            wanted, StructType([self._stored[name] for name in self._by])
        )
        partition_ids = (
            keys_df.selectExpr(self._partition(len(layers))).distinct().collect()
        )
        return semi_join(
            self._read({index: layers[index] for (index,) in partition_ids}),
            keys_df,
            self._by,
            hot=None,
        )

    def _read(self, layers: PartitionLayers) -> DataFrame:
        return self._load(self._paths(layers))

    def _resolved(self, rows: DataFrame, later: DataFrame) -> DataFrame:
        """Return the `rows` that are not superseded by a row in `later`."""
        return rows

    def _layers(self, before: int | None) -> PartitionLayers:
        """Load the latest manifest preceding batch `before`, avoiding a directory listing if `before - 1` exists."""
        batch_dir = (
            None if before is None else Location(self._spark, self._folder(before - 1))
        )
        if batch_dir is None or not batch_dir.exists():
            batch_ids = [
                int(name) + BEFORE_FIRST_BATCH
                for name in self._root.names()
                if name.isdigit()
            ]
            if not (
                earlier_ids := [
                    batch_id
                    for batch_id in batch_ids
                    if before is None or batch_id < before
                ]
            ):
                return {partition: [] for partition in range(self._partitions)}
            batch_dir = Location(self._spark, self._folder(earlier_ids[-1]))
        return dict(enumerate(json.loads((batch_dir / "layers.json").read_text())))

    def _folder(self, batch_id: int) -> str:
        return f"{self._root.path}/{batch_id - BEFORE_FIRST_BATCH:010d}"

    def _paths(self, layers: PartitionLayers) -> list[str]:
        return [
            f"{self._folder(batch_id)}/{'new' if batch_count == 1 else 'merged'}/partition={partition}"
            for partition, partition_layers in layers.items()
            for batch_id, batch_count in partition_layers
        ]

    def _partition(self, num_partitions: int) -> str:
        return f"pmod(hash({', '.join(self._by)}), {num_partitions})"

    def _load(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return align_schema(self._spark.range(0).limit(0), self._stored)
        return self._spark.read.schema(self._stored).parquet(*paths)

    def _write(self, rows: DataFrame, folder: Location, num_partitions: int) -> None:
        """Rebalance and write one file per partition, unless a skewed partition is large enough to be split."""
        rebalanced_df = with_columns(
            rows, partition=self._partition(num_partitions)
        ).hint("rebalance", "partition")
        rebalanced_df.write.partitionBy("partition").parquet(folder.path)


class KeyedTable(AppendTable):
    """A table where each micro-batch replaces all rows for its keys. `keys` must include the lookup columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        by: Sequence[str],
        partitions: int,
    ):
        super().__init__(
            spark, path, f"{schema}, _batch bigint, _removal boolean", by, partitions
        )
        self._keys = list(keys)

    def upsert(
        self, batch_id: int, rows: DataFrame, touched: DataFrame | None = None
    ) -> None:
        """Replace the rows for each key in `rows`, and delete keys that appear only in `touched`."""
        changes = with_columns(rows.select(self.columns), _removal="false")
        if touched is not None and any(self._layers(batch_id).values()):
            changes = union_widening(
                changes,
                with_columns(touched.select(self._keys).distinct(), _removal="true"),
            )
        self.append(batch_id, with_columns(changes, _batch=f"{batch_id}L"))

    def _read(self, layers: PartitionLayers) -> DataFrame:
        df = super()._read(layers)
        # A partition's base layer is the largest and supersedes nothing, so aggregate only the delta layers' keys.
        if delta_paths := self._paths(
            {partition: entries[1:] for partition, entries in layers.items()}
        ):
            df = self._resolved(df, self._load(delta_paths))
        return df.filter("NOT _removal").select(self.columns)

    def _resolved(self, rows: DataFrame, later: DataFrame) -> DataFrame:
        latest = aggregate_by(later, self._keys, _newest="max(_batch)")
        return (
            join_on(rows, latest, self._keys, "left")
            .filter("_batch = coalesce(_newest, _batch)")
            .drop("_newest")
        )


def _add_layer(layers: list[tuple[int, int]], batch_id: int) -> list[tuple[int, int]]:
    """Append a batch to `layers` in place, cascading merges of full tiers, and return the old layers to compact."""
    batch_count = 1
    to_compact = []
    max_per_tier = COMPACT_AFTER - 1
    while [size for _, size in layers[-max_per_tier:]] == [batch_count] * max_per_tier:
        to_compact += layers[-max_per_tier:]
        del layers[-max_per_tier:]
        batch_count *= COMPACT_AFTER
    layers.append((batch_id, batch_count))
    return to_compact
