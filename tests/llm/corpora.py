"""Small synthetic corpora for tests."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_dataframe

# Column names that the operators use for outputs and intermediate values.
CONFLICTING_COLUMNS = (
    "n_words shard text_hash class_id bucket content row token place words lines kept scan score original seed part"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "\x00 \x1c   É é ß 漢字 🙂",
    "x" * 100_000,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows`, with an extra column for each name in `CONFLICTING_COLUMNS`."""
    return create_dataframe(spark, schema, rows).selectExpr(
        "*", *(f"'own' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def generate_words(
    seed: int | str, count: int, vocab_size: int = 1_000_000
) -> list[str]:
    rng = Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def reference_tokenize(text: str | None) -> list[bytes]:
    """Split text into tokens of digits, letters and non-ASCII bytes, lowercasing only ASCII letters."""
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def runs(words: list, ngram_size: int) -> list[tuple]:
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
