"""Tests for Python worker memory usage during and after text processing."""

import os
import pickle
import tracemalloc
from collections.abc import Callable
from itertools import product
from pathlib import Path

import pyarrow as pa

from normwright.llm import bpe
from normwright.llm.corpus import map_text_batches
from normwright.llm.prefix_table import PrefixTable
from normwright.llm.queries import default_vocabulary
from tests.llm.corpora import documents


def measure_memory(func: Callable) -> tuple[object, int, int]:
    """Call `func` and return its result, the bytes still allocated on return, and the peak bytes allocated."""
    tracemalloc.start()
    try:
        return func(), *tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


def test_deserialized_vocabulary_has_small_memory_footprint():
    serialized = pickle.dumps(default_vocabulary())
    vocabulary, retained_bytes, _ = measure_memory(lambda: pickle.loads(serialized))
    assert retained_bytes < 450 * len(vocabulary.ranks)


def test_encoding_does_not_retain_python_objects_per_distinct_word():
    vocabulary = default_vocabulary()
    words = [bytes(letters) for letters in product(b"qxzj", repeat=8)]
    text = b" ".join(words)
    token_ids, _, peak_bytes = measure_memory(
        lambda: bpe.encode_texts(vocabulary, PrefixTable(vocabulary), [text])
    )
    assert (
        b"".join(vocabulary.tokens[token_id] for token_id in token_ids[0].as_py())
        == text
    )
    assert peak_bytes < 80 * len(words)


def test_worker_releases_freed_memory_to_os(spark):
    def get_rss_bytes(pid: int) -> int:
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    def allocate_memory(texts: list[bytes]) -> pa.Array:
        arrays = [pa.repeat(1, 1 << 17) for _ in range(24)]
        return pa.array(
            [
                [
                    os.getpid(),
                    get_rss_bytes(os.getpid()),
                    sum(array.nbytes for array in arrays),
                ]
            ]
        )

    (((pid, rss_during_task, allocated_bytes),),) = (
        documents(spark, [(1, "one")])
        .select(map_text_batches(allocate_memory, "array<long>"))
        .collect()
    )
    assert rss_during_task - get_rss_bytes(pid) > allocated_bytes / 2
