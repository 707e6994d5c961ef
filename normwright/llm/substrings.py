"""Exact substring deduplication: remove passages that repeat an earlier document, using fixed-block anchors.

When a source is split into non-overlapping blocks of half the window length, any repeat of `window` words contains a
complete block. Only these blocks are indexed, and every rolling window of block length probes the index. A matched
block is an *anchor*. Each anchor occurrence is extended left and right to the full windows that contain it, each
window is resolved to its first occurrence, and windows that are consecutive in both texts are merged into maximal
repeats. Extending all matches of a block together, rather than pairwise, keeps the work linear in the number of copies.

Documents are partitioned once into *shards* of bounded size, and fingerprints into the same number of *buckets*. A
shard sends each bucket one packed row of deduplicated fingerprints, so even the most frequent passage costs only one
entry per shard.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from normwright.errors import InputError
from normwright.functions.sql import quoted
from normwright.llm.corpus import sanitize_text
from normwright.llm.words import (
    GOLDEN,
    NON_SPACE,
    TokenizedTexts,
    run_start_mask,
    window_coverage_mask,
    index_in,
    mix64,
    to_struct_list_array,
    segment_sum,
    window_hashes,
)
from normwright.operators.frames import with_columns
from normwright.operators.skew import get_parallelism

RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "repeats array<struct<start: long, n_words: long, source_id: long, source_start: long>>"
)

# Above this many shards, each task processes several, because Spark tracks every pair of tasks in a shuffle.
MOST_TASKS = 50_000

_MESSAGE_SCHEMA = "shard int, sender int, entries binary"
# 31 fingerprint bits plus a low bit: 1 for a probe, 0 for an indexed block. Extension eliminates false positives.
_PROBE_DTYPE = np.dtype("<u4")
# The bucket id extends the 64-bit fingerprint, so the collision rate (about 1e-13 per window) does not grow with
# the corpus.
_WINDOW_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("recurs", "?")]
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, shard_bytes: int = 6 << 20
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, always against the original input. Returns
    one row per input row with the remaining `text` (spacing preserved), the original `n_words`, `n_removed` and
    `repeats`: the maximal spans that are contiguous in the same earliest source, with zero-based word offsets. A task
    holds about `shard_bytes` of text at a time.

    Nothing is removed from texts shorter than the window, including null and empty ones. Rows with equal ids are not
    deduplicated against each other, and null ids sort last. Other columns are shuffled with the texts and appended to
    the result, unless their names collide with a result column. Empty input produces empty output.
    """
    if window < 1:
        raise InputError("a window needs at least one word")
    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    passthrough_names = {
        f"other_{i}": name
        for i, name in enumerate(documents.columns)
        if name.lower() not in result_schema.names
    }
    passthrough_columns = (
        F.col(quoted(name)).alias(alias) for alias, name in passthrough_names.items()
    )
    texts = documents.select(
        F.col("doc_id").cast("long"),
        sanitize_text().cast("binary").alias("text"),
        *passthrough_columns,
    )
    row_bytes_sql = " + ".join(
        [
            "32 + length(text)",
            *(
                f"coalesce(octet_length(string({alias})), 0)"
                for alias in passthrough_names
            ),
        ]
    )
    total_bytes = texts.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").first()[0]
    num_shards = max(
        get_parallelism(documents.sparkSession), math.ceil(total_bytes / shard_bytes)
    )

    def group_by_shard(rows: DataFrame) -> GroupedData:
        return rows.repartitionById(min(num_shards, MOST_TASKS), "shard").groupBy(
            "shard"
        )

    def apply_to_shards(
        responses: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        cogrouped = shards.cogroup(group_by_shard(responses))
        return cogrouped.applyInArrow(
            lambda rows, incoming: func(_Shard(rows, window, num_shards), incoming),
            schema,
        )

    # All three passes over the texts reuse the same shuffle.
    shards = group_by_shard(
        with_columns(texts, shard=f"int(pmod(xxhash64(doc_id, text), {num_shards}))")
    )
    probes = shards.applyInArrow(
        lambda rows: _Shard(rows, window, num_shards).blocks_and_probes(),
        _MESSAGE_SCHEMA,
    )
    anchors = group_by_shard(probes).applyInArrow(_find_anchors, _MESSAGE_SCHEMA)
    candidate_windows = apply_to_shards(anchors, _Shard.extend_hits, _MESSAGE_SCHEMA)
    sources = group_by_shard(candidate_windows).applyInArrow(
        _find_sources, _MESSAGE_SCHEMA
    )
    schema = StructType(
        [*result_schema, *(texts.schema[alias] for alias in passthrough_names)]
    )
    deduplicated = apply_to_shards(
        sources, partial(_Shard.cut_repeats, schema=to_arrow_schema(schema)), schema
    )
    return deduplicated.toDF(*result_schema.names, *passthrough_names.values())


class _Shard:
    """One shard's documents sorted by id, with the hash of the block starting at each word."""

    def __init__(self, rows: pa.Table, window: int, buckets: int):
        self.rows = rows = rows.sort_by("doc_id")
        self.window = window
        self.block = (window + 1) // 2
        self.buckets = buckets
        self.send = partial(_pack_messages, rows["shard"][0].as_py())
        self.ranks = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self.words = TokenizedTexts(rows["text"].to_pylist(), NON_SPACE)
        self.blocks = window_hashes(self.words.hashes(), self.block)

    def blocks_and_probes(self) -> pa.Table:
        """Emit one index entry per distinct aligned block, and probes for all remaining rolling windows."""
        keys = self._probe_keys()
        is_full_block = self.words.fit(self.block)
        aligned_starts = np.flatnonzero(
            is_full_block & (self.words.places() % self.block == 0)
        )
        keys[aligned_starts[np.unique(keys[aligned_starts], return_index=True)[1]]] -= 1
        keys = np.sort(keys[is_full_block])
        keys = keys[run_start_mask(keys)]
        return self.send(keys >> 32, keys.astype(_PROBE_DTYPE))

    def extend_hits(self, anchors: pa.Table) -> pa.Table:
        """Emit the shard's first occurrence of each full window that contains an anchor."""
        buckets, entries = _unpack_messages(anchors, _PROBE_DTYPE)
        is_anchor = (
            index_in(self._probe_keys(), buckets.astype(np.uint64) << 32 | entries) >= 0
        )
        contains_anchor = window_coverage_mask(
            is_anchor[::-1], self.window - self.block + 1
        )[::-1]
        starts = np.flatnonzero(contains_anchor & self.words.fit(self.window))
        fingerprints, first_indices, counts = np.unique(
            self._fingerprints(starts), return_index=True, return_counts=True
        )
        starts = starts[first_indices]
        doc_indices = self.words.owners()[starts]
        fields = [
            fingerprints,
            self.ranks[doc_indices],
            starts - self.words.bounds[doc_indices],
            counts > 1,
        ]
        head, tail = self._halves(starts)
        return self.send(
            self._bucket(mix64(head) + tail),
            np.rec.fromarrays(fields, dtype=_WINDOW_DTYPE),
        )

    def cut_repeats(self, sources: pa.Table, schema: pa.Schema) -> pa.Table:
        """Merge windows that have an earlier source into repeated spans, and remove their words."""
        _, source_windows = _unpack_messages(sources, _WINDOW_DTYPE)
        starts = np.flatnonzero(self.words.fit(self.window))
        match_indices = index_in(
            self._fingerprints(starts), source_windows["fingerprint"].copy()
        )
        starts = starts[match_indices >= 0]
        matched_sources = source_windows[match_indices[match_indices >= 0]]
        has_earlier_source = (
            matched_sources["doc_id"] < self.ranks[self.words.owners()[starts]]
        )
        starts = starts[has_earlier_source]
        matched_sources = matched_sources[has_earlier_source]
        removed = window_coverage_mask(
            np.bincount(starts, minlength=len(self.blocks)), self.window
        )
        columns = dict(zip(self.rows.column_names, self.rows.columns)) | {
            "text": self._without(removed),
            "n_words": self.words.counts,
            "n_removed": segment_sum(removed, self.words.bounds),
            "repeats": self._chains(starts, matched_sources),
        }
        # Timestamps arrive in the session time zone but must be returned in the schema's time zone.
        return pa.table(columns).select(schema.names).cast(schema)

    def _chains(self, starts: np.ndarray, sources: np.ndarray) -> pa.Array:
        """Merge windows into spans while they advance by one word in both the document and the same source."""
        indices = np.arange(len(starts))
        is_boundary = (
            run_start_mask(starts - indices)
            | run_start_mask(sources["start"] - indices)
            | run_start_mask(sources["doc_id"])
        )
        run_starts = np.flatnonzero(
            is_boundary | run_start_mask(self.words.owners()[starts])
        )
        return to_struct_list_array(
            np.searchsorted(starts[run_starts], self.words.bounds),
            start=self.words.places()[starts[run_starts]],
            n_words=np.diff(run_starts, append=len(starts)) + self.window - 1,
            source_id=sources["doc_id"][run_starts],
            source_start=sources["start"][run_starts].astype(np.int64),
        )

    def _without(self, removed: np.ndarray) -> pa.Array:
        """Return the texts without the `removed` words and their trailing whitespace."""
        words = self.words
        removed_indices = np.flatnonzero(removed)
        doc_indices = words.owners()[removed_indices]
        is_run_start = run_start_mask(
            removed_indices - np.arange(len(removed_indices))
        ) | run_start_mask(doc_indices)
        gap_ends = np.append(words.starts, len(words.data))[
            removed_indices[np.roll(is_run_start, -1)] + 1
        ]
        boundaries = [[start] for start in words.offsets[:-1]]
        for doc_index, gap_start, gap_end in zip(
            doc_indices[is_run_start],
            words.starts[removed_indices[is_run_start]],
            gap_ends,
        ):
            boundaries[doc_index] += [gap_start, gap_end]
        retained_ranges = (
            zip(offsets[0::2], [*offsets[1::2], end - 1])
            for offsets, end in zip(boundaries, words.offsets[1:])
        )
        return pa.array(
            [
                b"".join(words.data[start:end] for start, end in ranges)
                for ranges in retained_ranges
            ],
            pa.string(),
        )

    def _probe_keys(self) -> np.ndarray:
        return self._bucket(self.blocks) << 32 | self.blocks & 0xFFFFFFFF | 1

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * self.buckets >> 32

    def _halves(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.blocks[starts], self.blocks[starts + self.window - self.block]

    def _fingerprints(self, starts: np.ndarray) -> np.ndarray:
        head, tail = self._halves(starts)
        return head * GOLDEN + tail


def _find_anchors(messages: pa.Table) -> pa.Table:
    """Return each shard's anchor entries: indexed blocks matched by a probe or by another shard's block."""
    shards, entries = _unpack_messages(messages, _PROBE_DTYPE)
    block_keys = entries[entries & 1 == 0] | 1
    match_indices = index_in(entries | 1, block_keys)
    hits = np.flatnonzero(match_indices >= 0)
    is_anchor = np.bincount(match_indices[hits], minlength=len(block_keys)) > 1
    anchor_indices = hits[is_anchor[match_indices[hits]]]
    return _pack_messages(
        messages["shard"][0].as_py(),
        shards[anchor_indices],
        entries[anchor_indices] | 1,
    )


def _find_sources(messages: pa.Table) -> pa.Table:
    """Return, per shard, the earliest occurrence of each of its windows that may duplicate an earlier document."""
    shards, windows = _unpack_messages(messages, _WINDOW_DTYPE)
    order = np.lexsort((windows["start"], windows["doc_id"], windows["fingerprint"]))
    shards, windows = shards[order], windows[order]
    is_run_start = run_start_mask(windows["fingerprint"])
    earliest = windows[is_run_start][np.cumsum(is_run_start) - 1]
    is_candidate = windows["recurs"] | (earliest["doc_id"] < windows["doc_id"])
    return _pack_messages(
        messages["shard"][0].as_py(), shards[is_candidate], earliest[is_candidate]
    )


def _pack_messages(sender: int, receivers: np.ndarray, entries: np.ndarray) -> pa.Table:
    """Serialize `entries` into one binary message per distinct receiver."""
    order = np.argsort(receivers, kind="stable")
    receivers = receivers[order]
    entries = entries[order]
    run_starts = np.flatnonzero(run_start_mask(receivers))
    offsets = pa.array(
        np.append(run_starts, len(entries)) * entries.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(entries.tobytes())
    return pa.table(
        {
            "shard": receivers[run_starts].astype(np.int32),
            "sender": np.full(len(run_starts), sender, np.int32),
            "entries": pa.Array.from_buffers(
                pa.binary(), len(run_starts), [None, offsets, data]
            ),
        }
    )


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize `messages` into parallel arrays of senders and entries."""
    payloads = messages["entries"].to_pylist()
    counts = np.array(
        [len(payload) // dtype.itemsize for payload in payloads], np.int64
    )
    return np.repeat(messages["sender"].to_numpy(), counts), np.frombuffer(
        b"".join(payloads), dtype
    )
