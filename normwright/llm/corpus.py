"""Shared helpers for the corpus operators: batched text UDFs, size-aware lookup joins and bounded sampling."""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normwright.llm import key_filter
from normwright.llm.words import iter_batch_slices
from normwright.operators.frames import with_columns
from normwright.operators.joins import join_on, join_salted
from normwright.operators.skew import sample_hot_values, get_parallelism
from normwright.sources.scratch import materialize, materialize_with_metrics

BROADCAST_BYTES = 16 << 20

# Composite key that distinguishes corpus rows even when ids are null or duplicated.
ROW_KEY = ["doc_id", "text_hash"]

_SAMPLE_HASH_RANGE = 1 << 52


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def row_key() -> list[Column]:
    """Return the `ROW_KEY` column expressions for a DataFrame of documents."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def map_text_batches(
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    text: Column | str = "text",
    batch_bytes: int = 1 << 19,
) -> Column:
    """Apply `func` to batches of UTF-8 texts as an Arrow UDF. It must return one `return_type` value per text.

    Each batch holds about `batch_bytes`, so the memory `func` uses does not depend on the session's Arrow batch size.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                pc.binary_length(batch).to_numpy(), batch_bytes
            ):
                yield func(batch[batch_slice].to_pylist())
        release_freed_memory()

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        sanitize_text(text).cast("binary")
    )


def release_freed_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS, so that a reused worker does not hold it in later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    *,
    wide: bool = False,
) -> DataFrame:
    """Join potentially skewed `rows` to a smaller lookup `table`, using null-safe key equality.

    The table is materialized and measured first. Up to `BROADCAST_BYTES` it is broadcast; otherwise both sides are
    shuffled and hot keys are salted with a hash of `spread_by`. Set `wide` for rows that carry full texts: those that
    a Bloom filter rules out skip the shuffle, although a left or anti join then scans `rows` twice.
    """
    size_expr = "sum(16 + octet_length(CAST(struct(*) AS string)))"
    lookup, metrics = materialize_with_metrics(
        table, size=size_expr, entries="count(*)"
    )
    if (metrics["size"] or 0) <= BROADCAST_BYTES:
        return join_on(rows, F.broadcast(lookup), keys, how)
    if not wide or metrics["entries"] > key_filter.CAPACITY:
        return join_salted(rows, lookup, keys, how, spread_by=spread_by)

    cast_keys = (F.col(name).cast(dtype) for name, dtype in rows.select(*keys).dtypes)
    flagged = key_filter.flag_candidates(
        rows, F.xxhash64(*keys), lookup.select(F.xxhash64(*cast_keys))
    )
    candidates, unmatched = (
        flagged.filter(F.col("is_candidate") == flag).drop("is_candidate")
        for flag in (True, False)
    )
    joined = join_salted(
        candidates,
        lookup,
        keys,
        how,
        hot=sample_hot_values(rows, keys),
        spread_by=spread_by,
    )
    return (
        joined
        if how in ("inner", "semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def drop_rows(documents: DataFrame, to_drop: DataFrame) -> DataFrame:
    """Anti-join `documents` against `to_drop` on `ROW_KEY`, preserving all document columns."""
    keyed = documents.select(*row_key(), F.struct("*").alias("row"))
    return look_up(
        keyed, to_drop.select(ROW_KEY).distinct(), ROW_KEY, "anti", ROW_KEY, wide=True
    ).select("row.*")


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition `df` by `key` if it is read from a single small file, which would otherwise run as one task."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        df.repartition(get_parallelism(df.sparkSession), key)
        if size < 128 << 20 and len(df.inputFiles()) == 1
        else df
    )


def sample_rows(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows: those with the lowest hashes of `key`."""
    key_hash = F.pmod(F.xxhash64(key), F.lit(_SAMPLE_HASH_RANGE))
    # Pre-filter so that the total rows emitted by all tasks stays near `max_rows`, regardless of the task count.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def limit_sample_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Deterministically downsample a bounded `sample` to one partition with at most `max_bytes` of binary `text`.

    Rows are deduplicated, and any text larger than a tenth of `max_bytes` is dropped.
    """
    rows = with_columns(
        with_columns(sample, text=sanitize_text().cast("binary")),
        _bytes="length(text)",
        _draw="xxhash64(*)",
    )
    candidates = materialize(rows.filter(f"_bytes <= {max_bytes // 10}").distinct())
    sizes = sorted(candidates.select("_draw", "_bytes").collect())
    overflow_hashes = (
        row_hash
        for (row_hash, _), total in zip(sizes, accumulate(size for _, size in sizes))
        if total > max_bytes
    )
    selected = candidates.filter(F.col("_draw") < next(overflow_hashes, (1 << 63) - 1))
    return selected.coalesce(1).sortWithinPartitions("_draw").drop("_draw", "_bytes")
