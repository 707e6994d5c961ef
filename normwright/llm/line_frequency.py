"""Document quality filters: per-document metrics and removal of boilerplate lines repeated within a host."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normwright.llm.corpus import look_up, map_text_batches, sanitize_text
from normwright.llm.words import (
    GOLDEN,
    NON_SPACE,
    TokenizedTexts,
    window_coverage_mask,
    index_in,
    to_struct_list_array,
    to_struct_array,
    segment_sum,
    window_hashes,
)
from normwright.operators.frames import with_columns, aggregate_by
from normwright.sources.scratch import materialize

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"

_PROFILE_SCHEMA = (
    ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    + ", lines array<struct<number: int, words: int, line: long>>"
)
_TEXT_KEY = ["host", "text_hash"]
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"0" * 9)
# Whitespace and UTF-8 continuation bytes.
_NOT_A_WORD_CHARACTER = bytes(
    byte for byte in range(256) if not NON_SPACE[byte] or byte >> 6 == 2
)


class QualityThresholds(NamedTuple):
    """Thresholds for removing boilerplate lines and rejecting low-quality documents.

    A line is removed if it occurs in more than `documents` of its host's documents, or in more than both
    `few_documents` and the fraction `host_share` of them. A document is `depleted` if line removal leaves fewer than
    `words_left` words or less than the fraction `share_left` of its words. It fails the base checks if it has fewer
    than `words` words, or more than `repeated_percent` percent of them are in repeated trigrams.
    """

    documents: int = 20
    few_documents: int = 2
    host_share: float = 0.02
    words_left: int = 20
    share_left: float = 0.3
    words: int = 50
    repeated_percent: int = 50


def evaluate_document_quality(
    documents: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return one row per input row with `doc_id`, quality metrics, the lines to remove and pass/fail flags.

    The metrics are `n_words` (words split on ASCII whitespace), `word_chars` (code points in those words),
    `n_symbols`, `n_dup_lines` (non-blank lines equal to an earlier line) and `n_repeat_words` (words in a trigram
    that repeats within the text). `removed_lines` holds zero-based line numbers, and `n_words_left` is the word count
    after removal. A document is `kept` unless it is `base_failed` or `depleted`; see `QualityThresholds`.

    Line matching ignores case, spacing and digit values; blank lines are never removed. Exact duplicates count as one
    document, because deduplication is a separate step that must retain one copy. Duplicate rows therefore get the same
    result, including those with null ids. A null host is treated as a regular host. Null and empty texts have no words
    and fail. Other columns are ignored, and empty input produces empty output.
    """
    return _evaluate_texts(documents, host, limits).drop(*_TEXT_KEY)


def remove_frequent_lines(
    documents: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass `evaluate_document_quality`, with all columns and boilerplate removed from `text`."""
    changed_df = _evaluate_texts(documents, host, limits).filter(
        "NOT kept OR size(removed_lines) > 0"
    )
    distinct_changes_df = changed_df.select(
        *_TEXT_KEY, "kept", "removed_lines"
    ).distinct()
    keyed_df = documents.select(
        *_text_key(host),
        "doc_id",
        sanitize_text().alias("text"),
        F.struct("*").alias("row"),
    )
    valid_df = look_up(
        keyed_df, distinct_changes_df, _TEXT_KEY, "left", ["doc_id"], wide=True
    ).filter("kept IS NOT false")
    retained_lines_sql = "array_except(sequence(0, size(lines) - 1), removed_lines)"
    cleaned_text = F.expr(
        f"if(kept, array_join(transform({retained_lines_sql}, number -> lines[number]), '\\n'), text)"
    )
    cleaned_df = with_columns(valid_df, lines="split(text, '\\n')").select(
        F.col("row").withField("text", cleaned_text).alias("row")
    )
    return cleaned_df.select("row.*")


def _text_key(host: Column | str) -> list[Column]:
    return [F.xxhash64(host).alias("host"), F.xxhash64("text").alias("text_hash")]


def _evaluate_texts(
    documents: DataFrame, host: Column | str, limits: QualityThresholds
) -> DataFrame:
    """Apply the quality rules. Texts are scanned once; later stages use only their metrics and line hashes."""
    nested_profiles_df = documents.select(
        "doc_id",
        *_text_key(host),
        map_text_batches(_profile_texts, _PROFILE_SCHEMA).alias("profile"),
    )
    profiles_df = materialize(
        nested_profiles_df.select("doc_id", *_TEXT_KEY, "profile.*")
    )
    distinct_texts_df = materialize(
        aggregate_by(profiles_df, _TEXT_KEY, lines="first(lines)")
    )

    lines_df = distinct_texts_df.selectExpr(*_TEXT_KEY, "inline(lines)")
    frequent_lines_df = look_up(
        lines_df,
        _find_frequent_lines(distinct_texts_df, limits),
        ["host", "line"],
        "semi",
        ["text_hash"],
    )
    removals_df = aggregate_by(
        frequent_lines_df,
        _TEXT_KEY,
        removed_lines="sort_array(collect_list(number))",
        lost="sum(words)",
    )
    evaluated_df = with_columns(
        look_up(profiles_df.drop("lines"), removals_df, _TEXT_KEY, "left", ["doc_id"]),
        removed_lines="coalesce(removed_lines, array())",
        n_words_left="n_words - coalesce(lost, 0)",
        base_failed=f"n_words < {limits.words} OR 100 * n_repeat_words > {limits.repeated_percent} * n_words",
        depleted=f"coalesce(n_words - lost < greatest({limits.words_left}, {limits.share_left} * n_words), false)",
    )
    return with_columns(evaluated_df, kept="NOT base_failed AND NOT depleted").drop(
        "lost"
    )


def _find_frequent_lines(texts: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Find each host's boilerplate lines. Partial aggregation before the shuffle avoids skew on hot hosts or lines."""
    lines_df = texts.selectExpr("host", "explode(array_distinct(lines.line)) AS line")
    line_counts_df = aggregate_by(lines_df, ["host", "line"], documents="count(*)")
    candidates_df = line_counts_df.filter(
        f"documents > {min(limits.few_documents, limits.documents)}"
    )
    with_totals_df = look_up(
        candidates_df,
        aggregate_by(texts, ["host"], total="count(*)"),
        ["host"],
        "inner",
        ["line"],
    )
    return with_totals_df.filter(
        f"documents > least({limits.documents}, {limits.host_share} * total)"
    ).select("host", "line")


def _profile_texts(texts: list[bytes]) -> pa.Array:
    words = TokenizedTexts(texts, NON_SPACE)
    line_numbers = []
    line_word_counts = []
    line_hashes = []
    bounds = [0]
    duplicate_counts = []
    for text in texts:
        seen_lines = set()
        for line_number, line in enumerate(text.split(b"\n")):
            if (
                tokens := line.decode()
                .casefold()
                .encode()
                .translate(_DIGITS_AS_ZERO)
                .split()
            ):
                seen_lines.add(line)
                line_numbers.append(line_number)
                line_word_counts.append(len(tokens))
                line_hashes.append(xxhash.xxh3_64_intdigest(b" ".join(tokens)))
        duplicate_counts.append(len(line_numbers) - bounds[-1] - len(seen_lines))
        bounds.append(len(line_numbers))
    return to_struct_array(
        n_words=words.counts,
        word_chars=np.array(
            [len(text.translate(None, _NOT_A_WORD_CHARACTER)) for text in texts]
        ),
        n_symbols=np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts]
        ),
        n_dup_lines=np.array(duplicate_counts),
        n_repeat_words=_count_repeated_ngram_words(words, 3),
        lines=to_struct_list_array(
            np.array(bounds),
            number=np.array(line_numbers, np.int32),
            words=np.array(line_word_counts, np.int32),
            line=np.array(line_hashes, np.uint64).view(np.int64),
        ),
    )


def _count_repeated_ngram_words(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    ngram_hashes = (
        window_hashes(words.hashes(), ngram_size)
        + words.owners().view(np.uint64) * GOLDEN
    )
    is_full_window = words.fit(ngram_size)
    sorted_hashes = np.sort(ngram_hashes[is_full_window])
    is_repeated = is_full_window & (
        index_in(
            ngram_hashes, sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
        >= 0
    )
    return segment_sum(window_coverage_mask(is_repeated, ngram_size), words.bounds)
