"""Detect data skew and estimate input size and parallelism ahead of a join or fan-out."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps each column name to the hashes of its hot values.
HotValues = Mapping[str, Sequence[int]]
NO_HOT_VALUES: HotValues = MappingProxyType({})

# A value is hot if it has at least HOT_ROWS rows and its fraction of the table is at least
# min(HOT_SHARE, HOT_TASKS / parallelism). Inputs below SMALL_INPUT_BYTES are not sampled.
HOT_SHARE = 0.01
HOT_TASKS = 2
HOT_ROWS = 20_000
SMALL_INPUT_BYTES = 4 << 20
SAMPLE_SHARE = 0.01

# Maximum on-disk size that is safe to broadcast, since compressed keys expand about 30x in a hash table.
BROADCAST_INPUT_BYTES = 4 << 20

_BYTES_PER_CORE = 64 << 20


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work whose cost Spark cannot estimate from its input size.

    A cluster may still be scaling up, so outside local mode both shuffle partitions and current cores are considered.
    """
    context = spark.sparkContext
    is_local_mode = context.master.partition("[")[0] == "local"
    return max(
        context.defaultParallelism,
        1 if is_local_mode else int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def sample_hot_values(df: DataFrame, columns: Sequence[str]) -> HotValues:
    """Detect hot values by sampling `df`. The result size is bounded by the task count, not the row count.

    Hot values only affect partitioning, so an inaccurate sample hurts performance but never correctness.
    """
    if df.isStreaming or get_largest_input_bytes(df) < SMALL_INPUT_BYTES:
        return {}
    # The trailing constant counts the sampled rows in the same pass.
    hashes_sql = f"posexplode(array({', '.join(f'xxhash64({column})' for column in columns)}, 0L)) AS (position, value)"
    value_counts = (
        df.sample(SAMPLE_SHARE, seed=0)
        .selectExpr(hashes_sql)
        .groupBy("position", "value")
        .count()
    )
    min_share = min(HOT_SHARE, HOT_TASKS / get_parallelism(df.sparkSession))
    top_values = value_counts.orderBy(F.desc("count")).take(
        int(len(columns) / min_share) + 1
    )
    hot_values = defaultdict(list)
    for position, value, count in top_values:
        if position < len(columns) and count >= max(
            top_values[0]["count"] * min_share, HOT_ROWS * SAMPLE_SHARE
        ):
            hot_values[columns[position]].append(value)
    return dict(hot_values)


def estimate_task_count(spark: SparkSession, size: int, bytes_per_task: int) -> int:
    """Return a task count that uses the whole cluster and splits `size` into at most `bytes_per_task` per task."""
    return max(get_parallelism(spark), -(-size // bytes_per_task))


def is_small_for_cluster(df: DataFrame) -> bool:
    """Return whether `df` is small enough that Spark's size-based partitioning would leave cores idle."""
    return (
        get_largest_input_bytes(df)
        < _BYTES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether Spark estimates `df` to be within the broadcast threshold, so a join needs no shuffle."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def is_unsafe_to_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would broadcast `df` based on a compressed size estimate when it may not fit in memory."""
    return (
        not df.isStreaming
        and get_largest_input_bytes(df) > BROADCAST_INPUT_BYTES
        and will_be_broadcast(df)
    )


def get_largest_input_bytes(df: DataFrame) -> int:
    """Return the stored size of the largest table that `df` reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
