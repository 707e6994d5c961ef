"""A Bloom filter in Spark SQL, used to prune rows that cannot match a table before a shuffle.

Each key sets four bits in one of `WORDS` 64-bit words. The filter is stored as a table of the nonzero words, so it
has at most `WORDS` rows of two longs regardless of the key count, and can always be broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normwright.operators.frames import with_columns, aggregate_by
from normwright.sources.scratch import materialize

WORDS = 1 << 21
# The false positive rate is about 1 in 6 with this many keys, and 1 in 1,000 with an eighth as many.
CAPACITY = 16 * WORDS

_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12, 18)
)


def flag_candidates(
    rows: DataFrame, row_hash: Column | str, key_hashes: DataFrame
) -> DataFrame:
    """Add `is_candidate`: true if the 64-bit `row_hash` is in the single-column `key_hashes`, with some false positives."""
    word_index_sql = f"shiftrightunsigned(_hash, 32) % {WORDS}"
    bucketed = with_columns(key_hashes.toDF("_hash"), _word=word_index_sql)
    bitmap = materialize(
        aggregate_by(bucketed, ["_word"], _bits=f"bit_or({_BLOOM_MASK_SQL})")
    )
    probed = with_columns(rows, _hash=row_hash).join(
        F.broadcast(bitmap), F.expr(f"{word_index_sql} = _word"), "left"
    )
    return with_columns(
        probed, is_candidate=f"coalesce((~_bits & ({_BLOOM_MASK_SQL})) = 0, false)"
    ).drop("_hash", "_word", "_bits")
